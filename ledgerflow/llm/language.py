"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of the letters in words.
The models share sorted arrays of n-gram hashes, with one column of
probabilities per language, so a text is scored for all languages by binary
search.  The language with the lowest cross-entropy per character wins; texts
that no model explains about as well as it explains known text are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import table, widened
from ledgerflow.llm.textbytes import distinct_words, mix, pieces_of, run_sums

ORDER = 4
DISCOUNT = 0.75
# The score compares languages as if over this many characters.
SCORE_CHARACTERS = 10
# So many distinct words are scored at once; each of their letters takes room for every language.
WORDS = 10_000
# A text is rejected beyond this many times the worst cross-entropy of held-back known text.
REJECT_RATIO = 1.25

# A-Z in lower case; ASCII characters that are not letters part words.
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every character of the words and the space after each: the hashes of
    the n-grams of order 0 to ORDER that end there, how many characters its word
    has before it (the space in front included), and each word's first place."""
    text = " " + "".join(w + " " for w in words.to_pylist())
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    spaces = np.flatnonzero(code == 32)
    places = np.arange(1, len(code))
    before = places - spaces[np.searchsorted(spaces, places) - 1]
    hashes = [np.zeros(len(code), np.uint64)]
    for k in range(1, ORDER + 1):
        grown = np.zeros(len(code), np.uint64)
        for back in range(k - 1, -1, -1):
            grown[k - 1 :] = (grown[k - 1 :] + code[k - 1 - back : len(code) - back] + np.uint64(1)) * _STEP
        hashes.append(mix(grown + np.uint64(k)))
    return hashes, np.concatenate([[0], before]), spaces


@dataclass
class LanguageModels:
    """grams[k] holds the sorted hashes of all k-grams and probability[k] their
    probability by language; contexts[k] and left[k] hold what each context
    leaves to the shorter one."""

    languages: list[str]
    grams: list[np.ndarray]
    probability: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]
    floor: float
    limit: float = np.inf

    def log_probability(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Of each word, by language, and its number of characters with the end."""
        hashes, before, spaces = _ngrams(words)
        chance = np.full((len(before), len(self.languages)), self.floor)
        for k in range(1, ORDER + 1):
            here = np.flatnonzero(before >= k - 1)[0 if k > 1 else 1 :]
            key = hashes[k][here]
            at = np.minimum(np.searchsorted(self.grams[k], key), len(self.grams[k]) - 1)
            known = self.grams[k][at] == key
            chance[here[known]] = self.probability[k][at[known]]
            other = here[~known]
            context = hashes[k - 1][other - 1] if k > 1 else np.zeros(len(other), np.uint64)
            at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            seen = self.contexts[k][at] == context
            chance[other[seen]] *= self.left[k][at[seen]]
        return run_sums(np.log2(chance), spaces + 1 - (np.arange(len(spaces)) == len(spaces) - 1))[: len(words)], np.diff(spaces)

    def cross_entropy(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of every text by language, and whether it has a letter."""
        word, words, first = distinct_words(column, LETTERS)
        if len(words) == 0:
            return np.zeros((len(first) - 1, len(self.languages))), np.zeros(len(first) - 1, bool)
        words = pc.utf8_lower(words)
        # A slice has the word after it too, which is left out again, so that slicing changes no value.
        scored = [(min(WORDS, len(words) - i), self.log_probability(words[i : i + WORDS + 1])) for i in range(0, len(words), WORDS)]
        bits, length = (np.concatenate([x[k][:n] for n, x in scored]) for k in (0, 1))
        letters = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
        total = run_sums(length[word], first)
        by_language = np.column_stack([run_sums(one[word], first) for one in bits.T])
        return -by_language / np.maximum(total, 1)[:, None], run_sums(letters[word], first) > 0


def _counts(texts: list[str]) -> list[tuple[np.ndarray, ...]]:
    """By order: the distinct n-grams, their context, their last n - 1
    characters, and their Kneser-Ney counts (how often for the longest and for
    those at a word's start; else after how many different characters)."""
    word, words, _ = distinct_words(pa.array(texts, pa.string()), LETTERS)
    hashes, before, _ = _ngrams(pc.utf8_lower(words))
    times = np.bincount(word, minlength=len(words))
    weight = np.concatenate([[0], np.repeat(times, pc.utf8_length(words).to_numpy() + 1)])
    found = []
    for k in range(ORDER, 0, -1):
        here = np.flatnonzero(before >= max(k - 1, 1))
        gram, at, group = np.unique(hashes[k][here], return_index=True, return_inverse=True)
        first = here[at]
        count = np.bincount(group, weight[here])
        if k < ORDER:
            longer = found[-1]
            after = np.bincount(np.searchsorted(gram, longer[2]), minlength=len(gram))
            count = np.where(after > 0, after, count)
        context = hashes[k - 1][first - 1] if k > 1 else np.zeros(len(first), np.uint64)
        found.append((gram, context, hashes[k - 1][first], count))
    return found[::-1]


def train(samples: dict[str, list[str]]) -> LanguageModels:
    """Models of the given texts by language.  Every fifth text is held back to
    set the limit for rejection."""
    languages = sorted(samples)
    counts = [_counts([t for i, t in enumerate(samples[x]) if i % 5 or len(samples[x]) < 5]) for x in languages]
    none = np.zeros(0, np.uint64)
    models = LanguageModels(languages, [none], [np.zeros((0, len(languages)))], [none], [np.zeros((0, len(languages)))], 0.0)
    if not languages:
        return models
    models.floor = 1 / (1 + max(1, len(np.unique(np.concatenate([c[0][0] for c in counts])))))
    lower = np.full((1, len(languages)), models.floor)
    for k in range(1, ORDER + 1):
        parts = [c[k - 1] for c in counts]
        gram, at = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
        context, suffix = (np.concatenate([p[i] for p in parts])[at] for i in (1, 2))
        contexts = np.unique(context)
        direct, left = np.zeros((len(gram), len(languages))), np.ones((len(contexts), len(languages)))
        for j, (own, own_context, _, count) in enumerate(parts):
            place = np.searchsorted(contexts, own_context)
            total = np.maximum(np.bincount(place, count, len(contexts)), 1)
            kinds = np.bincount(place, minlength=len(contexts))
            left[:, j] = np.where(kinds, DISCOUNT * kinds / total, 1)
            direct[np.searchsorted(gram, own), j] = (count - DISCOUNT) / total[place]
        shorter = lower[np.searchsorted(models.grams[k - 1], suffix)] if k > 1 else lower
        lower = direct + left[np.searchsorted(contexts, context)] * shorter
        models.grams.append(gram)
        models.probability.append(lower)
        models.contexts.append(contexts)
        models.left.append(left)
    worst = [0.0]
    for j, x in enumerate(languages):
        bits, letters = models.cross_entropy(pa.array(samples[x][::5], pa.string()))
        worst.extend(bits[letters, j])
    models.limit = REJECT_RATIO * max(worst) if max(worst) > 0 else np.inf
    return models


def learn_languages(labelled: DataFrame, texts_per_language: int = 1000, most_characters: int = 20_000) -> LanguageModels:
    """Models learned from labelled (doc_id, text, lang).

    The sample is at most texts_per_language whole texts of each language, of at
    most most_characters each, picked by a hash of doc_id.  Rows with a null
    text or language are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= most_characters) & F.col("text").rlike(r"\p{L}"))
    samples: dict[str, list[str]] = {}
    for row in known.select("lang", "text", F.row_number().over(order).alias("n")).where(F.col("n") <= texts_per_language).orderBy("lang", "n").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return train(samples)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """docs with lang_pred, score (0 to 1), cross_entropy and accepted.

    A null text, or one without a letter, gets `und`, score 0 and is not
    accepted; so is every text when no language was learned.  Other columns are
    kept; ones named like the results are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "accepted": "boolean"}
    kept = docs.drop(*added)

    @frugal
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches):
            n = batch.num_rows
            if models.languages:
                bits, letters = models.cross_entropy(batch.column(batch.schema.get_field_index("text")))
                best = bits.argmin(axis=1)
                lowest = bits[np.arange(n), best]
                score = 1 / np.exp2((lowest[:, None] - bits) * SCORE_CHARACTERS).sum(axis=1)
                names = np.where(letters, np.array(models.languages, object)[best], "und")
            else:
                letters, lowest, score, names = np.zeros(n, bool), np.zeros(n), np.zeros(n), np.full(n, "und", object)
            new = [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(lowest, mask=~letters), pa.array(letters & (lowest <= models.limit))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    return kept.mapInArrow(identify, widened(kept, ", ".join(f"{name} {kind}" for name, kind in added.items())))


def _checksum(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    models = learn_languages(docs.where(_checksum() % 4 != 2))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", (_checksum() % 4 == 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
