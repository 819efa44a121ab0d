"""Language identification by compression with one dictionary per language.

Text in a language compresses best with a dictionary of that language. Each
text is compressed whole, in frames short enough that the dictionary and not
the text itself supplies most matches, once per language.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRAME_BYTES = 4096
UNKNOWN = "und"


def language_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                          texts_per_language: int = 400, chars_per_text: int = 600) -> dict[str, bytes]:
    """A raw-content dictionary per language, from a bounded sample of labelled texts.

    For each value of ``lang_col``, the ``texts_per_language`` texts with the
    smallest hashes give an excerpt of ``chars_per_text`` characters from their
    middle. Null and empty texts and null labels teach nothing; equal texts
    count once.
    """
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .where("lang is not null and length(text) > 0")
    texts = texts.withColumn("order", F.xxhash64("text"))
    excerpt = F.substring("text", F.greatest(F.lit(1), ((F.length("text") - chars_per_text) / 2).cast("int")),
                          F.lit(chars_per_text))
    # Copies count once before any ranking, and 64 parts per language are ranked before the language itself.
    distinct = texts.groupBy("lang", "order").agg(F.min(excerpt).alias("excerpt")).withColumn("part", F.pmod("order", F.lit(64)))
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("order"))
    rows = (distinct.withColumn("rank", first("lang", "part")).where(F.col("rank") <= texts_per_language)
            .withColumn("rank", first("lang")).where(F.col("rank") <= texts_per_language)
            .orderBy("lang", "rank").collect())
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


def _compressors(dictionaries: dict[str, bytes], level: int) -> list:
    out = []
    for content in dictionaries.values():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_checksum=False,
                                            write_dict_id=False))
    return out


def compressed_sizes(compressors: list, text: str) -> list[int]:
    """Bytes that a whole text takes with each compressor."""
    data = text.lower().encode()
    frames = [data[at:at + FRAME_BYTES] for at in range(0, len(data), FRAME_BYTES)]
    return [sum(len(c.compress(f)) for f in frames) for c in compressors]


def predict_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01, level: int = 5) -> Column:
    """A struct ``(lang_pred, score, accepted)`` for each whole text.

    ``lang_pred`` is the language whose dictionary compresses the text best, the
    first in alphabetical order on a tie, and ``und`` for null texts, texts
    without a letter, or when no language is known. ``score`` (0 to 1) is the share of
    bytes saved against the second-best language; ``accepted`` says whether it
    reaches ``min_margin``.
    """
    dictionaries = dict(sorted(dictionaries.items()))
    names, state = list(dictionaries), []

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        if not state:
            state.extend(_compressors(dictionaries, level))
        out = []
        for value in texts:
            text = value.as_py()
            if not names or text is None or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0, False))
                continue
            sizes = compressed_sizes(state, text)
            best, second = (sorted(sizes) + sizes)[:2] if len(sizes) > 1 else (sizes[0], sizes[0])
            score = 1 - best / second
            out.append((names[sizes.index(best)], score, score >= min_margin))
        langs, scores, accepted = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang_pred", "score", "accepted"])

    return predict(text.cast("string"))
