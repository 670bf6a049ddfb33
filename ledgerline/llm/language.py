"""Language of a text, by word frequencies with backoff to character n-grams.

A known word scores by its log frequency in each language. An unknown word is cut into
the longest character n-grams of which the model knows any, and scores by their mean. A text scores
by the mean of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

LONGEST = 5  # characters of the longest n-gram; a word is read with a space on either side
UNDETERMINED = "und"
_NO_LETTERS = r"[^\p{L}]+"
_ROWS_AT_ONCE = 4000


@dataclass
class LanguageModel:
    """Languages, and the words and n-grams known, each with its row of `frequencies`.

    A row holds log frequencies, one per language. The last row is of zeros: it says nothing.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    frequencies: np.ndarray


def _frequencies(counts, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Grams and their log frequencies from rows (gram, lang, n), smoothed by half an occurrence."""
    place = {lang: i for i, lang in enumerate(languages)}
    row = {gram: i for i, gram in enumerate(dict.fromkeys(r.gram for r in counts))}
    table = np.full((len(row), len(languages)), 0.5)
    for gram, lang, n in counts:
        table[row[gram], place[lang]] += n
    return list(row), np.log(table / table.sum(axis=0))


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000, max_entries: int = 20_000) -> LanguageModel:
    """Learn from the texts of `docs` whose language is known.

    About `max_rows` documents are read, chosen by a hash of their id, and the `max_entries`
    most frequent words, and n-grams of each length, are kept per language: these bound
    what reaches the driver and the executors, whatever the size of `docs`.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, max_rows / max(1, known.select(lang_col).count()))
    picked = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))
    words = saved(
        picked.select(F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(text_col), _NO_LETTERS)).alias("gram"))
        .where("gram <> ''").groupBy("lang", "gram").agg(F.count("*").alias("n")), "words")
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    cut = lambda k: F.when(F.length(padded) >= k, F.transform(F.sequence(F.lit(1), F.length(padded) - (k - 1)), lambda i: F.substring(padded, i, F.lit(k)))).otherwise(F.array().cast("array<string>"))
    grams = words.select("lang", "n", F.explode(F.concat(*[cut(k) for k in range(1, LONGEST + 1)])).alias("gram")).where("gram <> ' '").groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    def most(counts: DataFrame, *by) -> list:
        rank = F.row_number().over(Window.partitionBy("lang", *by).orderBy(F.desc("n"), "gram"))
        return counts.withColumn("rank", rank).where(F.col("rank") <= max_entries).select("gram", "lang", "n").collect()

    word_rows, gram_rows = most(words), most(grams, F.length("gram"))
    languages = sorted({r.lang for r in word_rows})
    by_length = [[r for r in gram_rows if len(r.gram) == k] for k in range(1, LONGEST + 1)]
    known_words, *tables = [_frequencies(word_rows, languages)] + [_frequencies(rows, languages) for rows in by_length]
    names = [gram for grams, _ in tables for gram in grams]
    return LanguageModel(
        languages, {w: i for i, w in enumerate(known_words[0])}, {g: i for i, g in enumerate(names, len(known_words[0]))},
        np.vstack([known_words[1], *(t for _, t in tables), np.zeros((1, len(languages)))]))


def _word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Log frequency of each word per language, backing off to n-grams if it is unknown."""
    rows, starts, grams = [], [], model.grams
    for word in words:
        starts.append(len(rows))
        known = model.words.get(word)
        if known is not None:
            rows.append(known)
            continue
        padded = f" {word} "
        for k in range(min(LONGEST, len(padded)), 0, -1):
            found = [grams[g] for i in range(len(padded) - k + 1) if (g := padded[i : i + k]) in grams]
            if found:
                rows += found
                break
        else:
            rows.append(-1)
    return np.add.reduceat(model.frequencies[rows], starts) / np.diff(starts + [len(rows)])[:, None]


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of every text."""
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), _NO_LETTERS)
    words = lists.flatten().dictionary_encode()
    if not model.languages or not len(words):
        return languages, scores
    distinct, place = words.dictionary.to_pylist(), words.indices.to_numpy()
    per_word = _word_scores(model, distinct)
    is_word = np.array([w != "" for w in distinct])
    cuts = lists.offsets.to_numpy()
    for i in range(len(texts)):
        here = place[cuts[i] : cuts[i + 1]]
        here = here[is_word[here]]
        if len(here):
            total = per_word[here].sum(axis=0)
            best = int(total.argmax())
            # A text's words are not independent: their evidence counts by its square root.
            languages[i], scores[i] = model.languages[best], 1 / np.exp((total - total[best]) / np.sqrt(len(here))).sum()
    return languages, scores


def detect(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: (id_col, lang_pred, score), one row per row of `docs`.

    The score, 0 to 1, is the language's share of the evidence. A text that is null or has
    no letter is `und` with score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(id_col, F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                languages, scores = predict(shared.value, part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
