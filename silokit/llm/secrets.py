"""Secret scan: fixed patterns, and character models of random strings against identifiers.

Two first-order Markov models over characters are trained on labelled strings: random ones (keys,
digests) and ordinary ones (words and names). A long string without blanks counts as a secret when
it is more likely under the first by a clear margin of the log-likelihood ratio. The ratio of each
pair of characters is a small table inside the expression, so that a scan is one pass over the
texts without any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.tables import let, read, running_totals

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and least length of the match, or of its second group, in order of precedence.
PATTERNS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
#: Strings that the character models judge.
CANDIDATE = ("random", "[A-Za-z0-9+/_=-]{20,}", 0, 20)
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least log-likelihood ratio of a secret, in nats.
MARGIN = 8.0
#: Random strings made for training, and documents whose words are the ordinary ones.
TRAINING_STRINGS, TRAINING_DOCUMENTS = 20_000, 200
#: Possessive, as a loop that can be taken back needs stack for every part of a long chain of words.
WORD = r"\b[A-Za-z]++(?:[_-][A-Za-z]++)*+[0-9]{0,3}+\b"
MASK = "[secret]"


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of SYMBOLS, from strings (``text``, ``random``).

    Pairs are counted with Spark and half a count is added to each; the result has
    ``len(SYMBOLS) ** 2`` values, the second symbol running faster. Nulls and other characters are
    passed over; without samples all ratios are 0. So are those of pairs whose first symbol one class
    never has there, as with the hyphens of a dashed rule: nothing is known of what follows it.
    """
    pair = F.explode(let(F.split("text", ""), lambda c: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))), lambda i: F.concat(F.get(c, i - 1), F.coalesce(F.get(c, i), F.lit(""))))))
    n, at = len(SYMBOLS), {c: i for i, c in enumerate(SYMBOLS)}
    counts = {True: [[0.5] * n for _ in SYMBOLS], False: [[0.5] * n for _ in SYMBOLS]}
    pairs = (samples.where("text is not null and random is not null").select("random", pair.alias("pair"))
             .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count())
    for row in pairs.collect():  # at most two rows for each pair of symbols
        counts[row["random"]][at[row["pair"][0]]][at[row["pair"][1]]] += row["count"]
    return [math.log(r / sum(rs)) - math.log(o / sum(os)) if min(sum(rs), sum(os)) > 0.5 * n else 0.0
            for rs, os in zip(counts[True], counts[False]) for r, o in zip(rs, os)]


def log_ratio(text: Column, model: list[float]) -> Column:
    """Sum of the model's ratios over the neighbouring characters of a string of SYMBOLS."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    return let(codes, lambda k: F.aggregate(
        F.sequence(F.lit(1), F.size(k) - 1), F.lit(0.0),
        lambda s, i: s + F.coalesce(F.get(table, F.get(k, i - 1) * len(SYMBOLS) + F.get(k, i)), F.lit(0.0))))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern as structs (start, rank, end, kind, text), by code points.

    The texts between the matches, from ``split``, give the places that the matches alone lack.
    """
    rank = [k for k, *_ in PATTERNS + [CANDIDATE]].index(kind)
    span = "struct<start:int,rank:int,end:int,kind:string,text:string>"

    def spans(found: Column) -> Column:
        lengths = F.transform(found, F.length)
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(found))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        parts = F.arrays_zip(found.alias("text"), values.alias("value"), running_totals(F.zip_with(gaps, lengths, lambda a, b: a + b)).alias("end"))
        return F.transform(F.filter(parts, lambda p: F.length(p["value"]) >= least), lambda p: F.struct(
            (p["end"] - F.length(p["text"])).cast("int").alias("start"), F.lit(rank).alias("rank"), p["end"].cast("int").alias("end"),
            F.lit(kind).alias("kind"), p["text"].alias("text")))
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(F.array().cast(f"array<{span}>"))


def find(docs: DataFrame, model: list[float], name: str = "secrets") -> DataFrame:
    """Adds the column ``name``: the spans of every secret in ``text``, by start and then kind.

    All other columns stay as they are; a null text has no secrets. Spans of the patterns may
    overlap with each other and with those of the character models.
    """
    text = F.coalesce("text", F.lit(""))
    # a run of hexadecimal digits that is too short cannot hold a longer one
    fixed = [_spans(text, k, "[0-9a-f]{24,}" if k == "hex" else p, g, n) for k, p, g, n in PATTERNS]
    random = F.filter(_spans(text, *CANDIDATE), lambda s: log_ratio(s["text"], model) >= MARGIN)
    return docs.withColumn(name, F.sort_array(F.concat(*fixed, random)))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings (``text``, ``random``) of both classes.

    Random ones are TRAINING_STRINGS digests in hexadecimal and base 64; ordinary ones are all words
    of the first TRAINING_DOCUMENTS documents by hash, but for those that assign a secret.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = docs.sparkSession.range(TRAINING_STRINGS).select(
        F.when(F.col("id") % 2 == 0, digest).otherwise(F.base64(F.unhex(digest))).alias("text"),
        F.lit(True).alias("random"))
    chosen = (docs.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    words = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    ordinary = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
                .where(~F.col("text").rlike(ASSIGNED)).select(words.alias("text"), F.lit(False).alias("random")))
    return random.union(ordinary)


def redacted(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by MASK, ``n_chars`` counted anew; all rows stay.

    Overlapping secrets are replaced together, and a null text stays null.
    """
    text, spans = F.col("text"), "secrets"
    while spans in docs.columns:
        spans += "_found"
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, s):
        gap = text.substr(done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.lit(MASK))).otherwise(done["out"]).alias("out"))

    clean = F.aggregate(spans, empty, step,
                        lambda d: F.concat(d["out"], text.substr(d["at"] + 1, F.length(text))))
    out = find(docs, model, spans).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the fixed patterns' spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find(docs, train(labelled_strings(docs)))
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, label), ",")
    base = F.filter("secrets", lambda s: s["kind"] != CANDIDATE[0])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k, *_ in PATTERNS),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
