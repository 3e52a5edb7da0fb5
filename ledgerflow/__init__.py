"""ledgerflow: bank-statement ingest, categorisation and spending reports on Spark."""
