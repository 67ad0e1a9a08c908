"""Quality rules: repetition and symbols, and how well a public vocabulary fits the text.

Ordinary writing keeps within a band of characters per token, of tokens that
fall back to single bytes, and of token entropy. Broken encodings, random
strings and text made of few tokens leave it. The bands depend on the script
most letters of a text belong to, as vocabularies fit scripts unequally well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from issuelake.llm.pieces import flat, from_offsets, sliced, starts_of, sums
from issuelake.llm.sentence_pieces import check_model, piece_cache, pre_tokens, spaced_text
from issuelake.session import written

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Bits by which a text's token entropy may stay below that of like texts.
ENTROPY_GAP = 0.45
#: Texts of a language at which its own fit counts as much as the fixed curve.
FIXED_WEIGHT = 100
#: Token entropy of ordinary prose as a quadratic of the logarithm of its number of tokens.
KNOWN_CURVES = {
    "de": (1.443, 0.8875, -0.0371),
    "en": (0.866, 1.0116, -0.0420),
    "es": (1.343, 0.9087, -0.0378),
    "fr": (1.930, 0.7858, -0.0324),
}
#: Byte tokens of the vocabulary: one for each byte value, from this id on.
FIRST_BYTE_ID = 3


@dataclass(frozen=True)
class Band:
    """What a text may measure without being rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_share: float


#: Script, its UTF-8 lead bytes, and its band. A lead byte stands for a block of letters.
SCRIPTS = {
    "latin": ((0xC3, 0xC9), Band(1.3, 12.0, 0.15, 0.5)),
    "greek": ((0xCD, 0xCF), Band(0.6, 8.0, 0.5, 0.5)),
    "cyrillic": ((0xD0, 0xD4), Band(0.9, 10.0, 0.3, 0.5)),
    "hebrew_arabic": ((0xD6, 0xDD), Band(0.5, 8.0, 0.7, 0.45)),
    "indic_other": ((0xE0, 0xE1), Band(0.2, 8.0, 0.98, 0.35)),
    "east_asian": ((0xE3, 0xED), Band(0.3, 4.0, 0.8, 0.45)),
}


def _inside(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _ranked_windows(codes: np.ndarray) -> np.ndarray:
    """A number for each run of ``WINDOW`` codes, equal for equal runs: runs are doubled until long enough."""
    ranks, width = codes.astype(np.int64), 1
    while width < WINDOW and len(ranks) > width:
        ranks = pd.factorize(ranks[:-width] * (int(ranks.max()) + 1) + ranks[width:])[0].astype(np.int64)
        width *= 2
    return ranks if width == WINDOW else ranks[:0]


def text_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text, which stands behind a space that isn't part of it."""
    n = len(offsets) - 1
    blank = (data == 32) | _inside(data, 9, 13)
    word_start = ~blank
    word_start[1:] &= blank[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    word_start[inner] = ~blank[inner]
    starts = np.flatnonzero(word_start)
    words_before = np.searchsorted(starts, offsets)
    n_words = np.diff(words_before)

    # Words end to end without the blanks between them.
    kept_before = np.concatenate(([0], np.cumsum(~blank)))
    words = from_offsets(data[~blank], np.append(kept_before[starts], kept_before[-1])).dictionary_encode()
    windows = _ranked_windows(words.indices.to_numpy(zero_copy_only=False)) if len(starts) else np.zeros(0, np.int64)
    text_of_word = np.repeat(np.arange(n), n_words)
    first_words = np.arange(len(windows))
    within = text_of_word[first_words] == text_of_word[first_words + WINDOW - 1] if len(windows) else np.zeros(0, bool)
    first_words = first_words[within]
    repeated = first_words[pd.Series(windows[within] * n + text_of_word[first_words]).duplicated(keep=False).to_numpy()]
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    in_repeat = np.cumsum(steps)[:-1] > 0

    # Lines without their line feeds.
    feed = data == 10
    line_start = np.zeros(len(data), dtype=bool)
    line_start[1:] = feed[:-1]
    lines_at = starts_of(line_start, offsets)
    in_line = ~feed
    in_line[inner] = False
    text_before = np.concatenate(([0], np.cumsum(in_line)))
    lines = from_offsets(data[in_line], np.append(text_before[lines_at], text_before[-1])).dictionary_encode()
    text_of_line = np.repeat(np.arange(n), np.diff(np.searchsorted(lines_at, offsets)))
    has_word = sums(~blank, np.append(lines_at, len(data))) > 0
    same = pd.Series(lines.indices.to_numpy(zero_copy_only=False).astype(np.int64) * n + text_of_line).duplicated().to_numpy()

    is_symbol = np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": sums(~blank & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(is_symbol, offsets),
        "n_dup_lines": np.bincount(text_of_line[same & has_word], minlength=n).astype(np.int64),
        "n_repeat_words": sums(in_repeat, words_before),
    }


def fertility(ids: np.ndarray, token_offsets: np.ndarray, n_chars: np.ndarray) -> dict[str, np.ndarray]:
    """Characters per token, share of byte tokens, and token entropy of each text.

    ``entropy_share`` relates the entropy to the most that so many tokens
    could have, so that short and long texts compare. A text of fewer than two
    tokens has share 1.
    """
    n_tokens = np.diff(token_offsets)
    n = len(n_tokens)
    is_byte = _inside(ids, FIRST_BYTE_ID, FIRST_BYTE_ID + 255)
    keys = np.sort(np.repeat(np.arange(n, dtype=np.int64), n_tokens) << 32 | ids)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    weighted = np.bincount(keys[first] >> 32, weights=times * np.log2(times), minlength=n) if len(keys) else np.zeros(n)
    many = np.maximum(n_tokens, 1)
    entropy = np.log2(many) - weighted / many
    return {
        "n_tokens": n_tokens.astype(np.int64),
        "chars_per_token": n_chars / many,
        "byte_share": sums(is_byte, token_offsets) / many,
        "token_entropy": entropy,
        "entropy_share": np.where(n_tokens > 1, entropy / np.log2(np.maximum(n_tokens, 2)), 1.0),
    }


def main_script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index into ``SCRIPTS`` of the script that most letters of each text belong to; Latin on a tie."""
    counts = [sums(_inside(data, *lead), offsets) for lead, _ in SCRIPTS.values()]
    counts[0] = counts[0] + sums(_inside(data | 0x20, ord("a"), ord("z")), offsets)
    return np.argmax(np.stack(counts), axis=0)


def fixed_entropy(langs: list[str | None], script: np.ndarray, n_tokens: np.ndarray, least_share: np.ndarray) -> np.ndarray:
    """The token entropy to expect of each text without having seen others of its language.

    Languages of ``KNOWN_CURVES`` have a curve for their Latin script. For all others
    it lies so that a text fails by it only where the band of its script fails it too.
    """
    x = np.log2(np.maximum(n_tokens, 1))
    expected = least_share * x + ENTROPY_GAP
    for lang, curve in KNOWN_CURVES.items():
        known = np.array([name == lang for name in langs], dtype=bool) & (script == list(SCRIPTS).index("latin"))
        expected[known] = np.polynomial.polynomial.polyval(x[known], curve)
    return expected


def fitted_entropy(measured: DataFrame) -> DataFrame:
    """Fit token entropy as a quadratic of the logarithm of text length, by language.

    Returns ``band_group`` with the coefficients ``c0``, ``c1``, ``c2`` and ``own``, the
    weight of the fit against the fixed curve, which grows smoothly with the number of
    texts. The fit needs only sums, which Spark adds up over all texts; one row per
    language comes to the driver. No language's fit sees texts of another.
    """
    x, y = F.log2("n_tokens"), F.col("token_entropy")
    terms = {f"x{p}": F.sum(F.pow(x, F.lit(p))) for p in range(5)} | {f"y{p}": F.sum(y * F.pow(x, F.lit(p))) for p in range(3)}
    usable = measured.where(~F.col("base_failed") & (F.col("n_tokens") > 1))
    groups = usable.groupBy("band_group").agg(*(v.alias(k) for k, v in terms.items())).collect()

    def solve(row: Row) -> list[float]:
        left = np.array([[row[f"x{i + j}"] for j in range(3)] for i in range(3)])
        right = np.array([row[f"y{i}"] for i in range(3)])
        return [float(c) for c in np.linalg.lstsq(left, right, rcond=None)[0]]

    fits = [(r["band_group"], *solve(r), r["x0"] / (r["x0"] + FIXED_WEIGHT)) for r in groups]
    return measured.sparkSession.createDataFrame(fits, "band_group string, c0 double, c1 double, c2 double, own double")


def judge_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """Measure every text and decide whether it is kept; one row per input row.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and texts
    where over ``MAX_REPEAT_PERCENT`` percent of words lie in repeated 8-word
    windows. The others are kept if they stay within the band of their script
    and their token entropy is at most ``ENTROPY_GAP`` bits below what texts of
    their language and length have. That is a fixed curve where a language has few
    texts, and more and more the fit of its own texts where it has many.

    A null text has no words and fails. Without a language the script stands
    in for it. Null ids and repeated rows pass through; other columns are not
    read, whatever their names. The measures are written once as a table in
    the shared work folder, as the fit and the verdict both read them.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_model(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bands = np.array([[b.min_chars_per_token, b.max_chars_per_token, b.max_byte_share, b.min_entropy_share] for _, b in SCRIPTS.values()])
    names = np.array(list(SCRIPTS))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(shared.value)
        for batch in sliced(batches, "spaced"):
            data, offsets = flat(batch.column("spaced"))
            found = text_measures(data, offsets)
            ids, token_offsets = cache.tokens(data, offsets, pre_tokens(data, offsets))
            n_chars = np.maximum(sums((data & 0xC0) != 0x80, offsets) - 1, 0)
            found |= fertility(ids, token_offsets, n_chars)
            script = main_script(data, offsets)
            low, high, most_bytes, least_entropy = bands[script].T
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
            fits = (found["chars_per_token"] >= low) & (found["chars_per_token"] <= high)
            fits &= (found["byte_share"] <= most_bytes) & (found["entropy_share"] >= least_entropy)
            found |= {"base_failed": failed, "fits": fits, "script": names[script]}
            found["fixed_entropy"] = fixed_entropy(batch.column("lang").to_pylist(), script, found["n_tokens"], least_entropy)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), *(pa.array(found[c]) for c in columns)], ["id", "lang", *columns]
            )

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "fits"]
    columns += ["script", "n_tokens", "chars_per_token", "byte_share", "token_entropy", "entropy_share", "fixed_entropy"]
    kinds = ["long"] * 5 + ["boolean"] * 2 + ["string", "long"] + ["double"] * 5
    id_type = docs.schema[id_col].dataType.simpleString()
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), lang.alias("lang"), spaced_text(text_col).alias("spaced"))
    schema = ", ".join([f"id {id_type}", "lang string", *(f"{c} {k}" for c, k in zip(columns, kinds, strict=True))])
    measured = rows.mapInArrow(judge, schema).withColumn("band_group", F.coalesce("lang", "script"))
    measured = written(measured, "text-measures")
    fitted = F.col("c0") + F.col("c1") * F.log2("n_tokens") + F.col("c2") * F.pow(F.log2("n_tokens"), F.lit(2))
    expected = F.col("own") * fitted + (1 - F.col("own")) * F.col("fixed_entropy")
    gap = F.coalesce(expected - F.col("token_entropy"), F.lit(0.0))
    return measured.join(fitted_entropy(measured), "band_group", "left").select(
        F.col("id").alias(id_col),
        *columns[:6],
        (~F.col("base_failed") & F.col("fits") & (gap <= ENTROPY_GAP)).alias("kept"),
        *columns[7:-1],
        gap.alias("entropy_gap"),
    )
