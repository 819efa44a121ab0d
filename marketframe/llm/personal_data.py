"""Personal data in texts: fixed patterns, and contexts learned from what they find.

Matches of the fixed patterns are seeds. The two words before a seed are a
lexical pattern for its kind. Patterns and the identifiers that occur after
them form a graph on which confidence is passed back and forth: a pattern is as
good as the identifiers it precedes, and an identifier as good as its best
patterns. Identifiers after high-confidence patterns are reported too, even if
no fixed pattern describes them. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import reuse

# Kinds in the order in which spans with equal starts are listed. Each pattern
# may start only where a run of its first characters does, or right after the
# previous match; this finds the same matches and keeps the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Any word with a digit may be an identifier that no fixed pattern describes.
CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
KINDS = list(PATTERNS)


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match has the number of digits, the sum check or the values that its kind asks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    back = F.reverse(digits)

    def add(total, i):
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
    small = F.forall(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "card", F.when(F.length(digits).between(12, 19), luhn).otherwise(False))
            .when(kind == "ip", small).when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """Every match with its place and the words before it, from ``texts(doc_id, text_key, text)``.

    Splitting a text by a pattern gives the gaps between matches; running sums
    over the lengths of gaps and matches give their places in characters.
    """
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"),
                               F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("values"))
                      for k, p in {**PATTERNS, "candidate": CANDIDATE}.items()))
    with_any = texts.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text_key", "text", F.inline(kinds)).where(F.size("values") > 0)
    rows = with_any.select("doc_id", "text_key", "kind", F.posexplode(F.arrays_zip(
        F.col("values").alias("value"), F.split("text", F.col("pattern"), -1).alias("gap"))).alias("i", "m"))
    rows = rows.where("m.value is not null").select(
        "doc_id", "text_key", "kind", "i", "m.value", F.length("m.gap").alias("gap"),
        F.lower(F.regexp_extract(F.right("m.gap", F.lit(60)), r"(\S+\s+\S+)\s*$", 1)).alias("context"))
    in_text = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(in_text)
    return (rows.dropDuplicates(["doc_id", "text_key", "kind", "i"]).withColumn("end", end)
            .withColumn("start", F.col("end") - F.length("value")).drop("i", "gap"))


def learn_contexts(seen: DataFrame, rounds: int = 2, min_confidence: float = 0.8, min_seeds: int = 5) -> DataFrame:
    """``(context, kind, confidence)`` of the patterns to trust, from ``seen(context, value, kind)``.

    ``kind`` is null for identifiers that no fixed pattern describes. Repeated
    pairs of context and value count once, so copies of a text add no evidence.
    """
    pairs = reuse(seen.where("length(context) > 0").groupBy("context", "value").agg(F.max("kind").alias("seed")))
    size = pairs.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= min_seeds)
    known = pairs.where("seed is not null").select("context", "value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust"))
    patterns = None
    for _ in range(rounds):
        patterns = (known.groupBy("context", "kind").agg(F.sum("trust").alias("trust"), F.count("*").alias("seeds"))
                    .where(F.col("seeds") >= min_seeds).join(size, "context")
                    .select("context", "kind", (F.col("trust") / (F.col("n") + 1)).alias("confidence")))
        best = pairs.where("seed is null").join(patterns, "context").groupBy("value", "kind").agg(F.max("confidence").alias("trust"))
        spread = pairs.where("seed is null").join(best, "value").select("context", "value", "kind", "trust")
        known = pairs.where("seed is not null").select("context", "value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).union(spread)
    return patterns.where(F.col("confidence") >= min_confidence)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_confidence: float = 0.8,
                       min_seeds: int = 5) -> DataFrame:
    """``(doc_id, text_key, spans)`` for documents with personal data; the others have no row.

    ``spans`` is an array of ``(start, place, kind, end, value, seed)`` by start and kind: character places, the end
    exclusive, and whether a fixed pattern found it. ``text_key`` is the hash of
    the text, so repeated ids with different texts stay apart; equal rows give one row.
    Null and empty texts have no spans. A learned span never overlaps a fixed one.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    found = reuse(_matches(texts).where((F.col("kind") == "candidate") | _valid(F.col("kind"), F.col("value"))))
    fixed, candidates = found.where("kind <> 'candidate'"), found.where("kind = 'candidate'")
    taken = fixed.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    free = (candidates.join(taken, ["doc_id", "text_key"], "left")
            .where(~F.coalesce(F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start"))), F.lit(False)))
            .where(F.length("value") >= 6).drop("taken"))
    contexts = learn_contexts(fixed.select("context", "value", "kind").union(free.select("context", "value", F.lit(None).cast("string"))),
                              min_confidence=min_confidence, min_seeds=min_seeds)
    learned = free.drop("kind").join(contexts, "context").groupBy("doc_id", "text_key", "start", "end", "value") \
        .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    columns = ["doc_id", "text_key", "kind", "start", "end", "value"]
    spans = fixed.select(*columns, F.lit(True).alias("seed")).union(learned.select(*columns, F.lit(False)))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.withColumn("place", place).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end", "value", "seed"))).alias("spans"))


def with_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """``docs`` with the spans of each text in ``out_col``; an empty array if there are none."""
    spans = find_personal_data(docs, id_col, text_col).select(F.col("doc_id").alias("_pii_id"), F.col("text_key").alias("_pii_key"),
                                                             F.col("spans").alias("_pii_spans"))
    joined = docs.join(spans, (F.col(id_col) == F.col("_pii_id")) & (F.xxhash64(text_col) == F.col("_pii_key")), "left")
    return joined.withColumn(out_col, F.coalesce("_pii_spans", F.array().cast(spans.schema["_pii_spans"].dataType))).drop("_pii_id", "_pii_key", "_pii_spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one, named by the first."""
    def put(state, s):
        start, end = F.greatest(s["start"], state["at"]), F.greatest(s["end"], state["at"])
        piece = F.substring(text, (state["at"] + 1).cast("int"), (start - state["at"]).cast("int"))
        inside = s["start"] < state["at"]
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(end.alias("at"), F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(piece, label))).alias("parts"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, first, put, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))))
