"""Quality rules: statistics of each text, and how often its lines stand in other documents.

Lines are normalised and hashed, and each is counted over the distinct texts of its host. Where a
line passes the limit, texts are counted again by what they hold besides such lines: texts with
nearly nothing of their own are copies of one text, exact or nearly so, and count as one document.
Lines in more documents than the limit are taken out of the texts as boilerplate, and a document is
rejected when too few of its words are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.tables import let, part, read, running_totals, stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Fewest words, and largest share (%) of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Share of a host's texts that may have a line, but so many documents at least, and the least share
#: of words that must be left without the lines above that limit.
LINE_SHARE, LINE_DOCUMENTS, LEAST_LEFT = 0.01, 20, 0.3
#: Fewest words with letters of a line that is taken out: shorter ones recur in texts by themselves.
LINE_WORDS = 6
WINDOW = 3
#: Least share of a text's words in lines of its own that makes it a document besides its near copies,
#: and the window hashes of a line by which a changed line is known again.
LEAST_OWN, LINE_WINDOWS = 0.05, 3


def repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found twice or more, from the windows' hashes.

    Hashes are sorted together with their positions, packed into one number each, so that equal
    windows meet; where the packing cut off bits, the whole hashes are compared.
    """
    def count(h: Column) -> Column:
        bits = F.length(F.bin(F.size(h)))
        low = F.pow(F.lit(2), bits).cast("long") - 1
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i)))

        def repeats(p: Column) -> Column:
            places = let(F.transform(p, lambda x: x.bitwiseAND(low).cast("int")), lambda at: F.sort_array(F.filter(
                F.transform(at, lambda i, k: F.when(
                    (F.get(h, i) == F.get(h, F.get(at, k - 1))) | (F.get(h, i) == F.get(h, F.get(at, k + 1))), i)),
                F.isnotnull)))
            return let(places, lambda r: F.aggregate(
                F.transform(r, lambda i, k: F.least(F.coalesce(F.get(r, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"), lambda s, n: s + n))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(packed, repeats)).otherwise(F.lit(0).cast("long"))
    return let(windows, count)


def _with_windows(lines: Column, windows: Column) -> Column:
    """Adds to each line (``line``, ``words``, ``long``) the smallest hashes of its windows (``least``)."""
    def of_ends(ends: Column) -> Column:
        def least(x: Column, k: Column) -> Column:
            own = part(windows, F.get(ends, k) - x["words"], F.get(ends, k) - WINDOW + 1)
            return F.when(x["words"] < WINDOW, F.array(x["line"])).otherwise(F.slice(F.sort_array(own), 1, LINE_WINDOWS))
        return F.transform(lines, lambda x, k: F.struct(x["line"].alias("line"), x["words"].alias("words"), x["long"].alias("long"),
                                                        least(x, k).alias("least")))
    return let(running_totals(F.transform(lines, lambda x: x["words"])), of_ends)


def _plain(line: Column) -> Column:
    """A line in lower case, with blanks, punctuation and digits as one blank."""
    return F.regexp_replace(F.lower(line), r"[\s\p{Punct}\d]+", " ")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def _statistics(text: Column) -> Column:
    """Struct of a text's counts and its lines (hash, words, whether long, smallest window hashes)."""
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda line: F.size(F.filter(F.split(_plain(line), " "), lambda w: w.rlike(r"\p{L}"))) >= LINE_WORDS
    hashed = lambda line: F.struct(_line_hash(line).alias("line"),
                                   F.size(F.array_remove(F.split(line, BLANKS), "")).alias("words"), long(line).alias("long"))

    def of_words(w: Column) -> Column:
        windows = F.when(F.size(w) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(WINDOW)))
        )).otherwise(F.array().cast("array<bigint>"))
        return let(windows, lambda h: let(lines, lambda ls: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(h).alias("n_repeat_words"),
            let(F.transform(ls, hashed), lambda rows: _with_windows(rows, h)).alias("lines"))))
    return let(words, of_words)


def _boilerplate(rows: DataFrame) -> DataFrame:
    """Places (``row_id``, ``line``, ``words``) of the lines in more documents than the limit."""
    lines = rows.select("row_id", "host", "text_hash", "n_words", F.explode("lines").alias("l")).select(
        "row_id", "host", "text_hash", "n_words", F.xxhash64("host", "l.line").alias("line"), "l.words", "l.long", "l.least")
    limits = rows.select("host", "text_hash").distinct().groupBy("host").agg(
        F.greatest(F.lit(LINE_DOCUMENTS), LINE_SHARE * F.count("*")).alias("limit"))
    texts = stored(lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
                   .where("texts > 1"), "line-texts")
    common = stored(texts.join(limits, "host").where("texts > limit").select("line", "limit"), "common-lines")
    places = stored(lines.join(common, "line").select("row_id", "host", "line", "words", "long", "least", "limit"), "common-places")
    known = stored(places.select("host", F.explode("least").alias("window")).distinct(), "common-windows")
    others = (lines.join(places.select("row_id").distinct(), "row_id", "left_semi").join(common, "line", "left_anti")
              .select("row_id", "host", "line", "words", "n_words", F.col("least")[0].alias("first"), F.explode("least").alias("window")))
    # a line with a window of a common line is that line with a few words changed
    own = (others.join(known.withColumn("changed", F.lit(1)), ["host", "window"], "left")
           .groupBy("row_id", "line").agg(F.max("words").alias("words"), F.max("n_words").alias("n_words"),
                                          F.min("first").alias("first"), F.count("changed").alias("changed"))
           .where("changed = 0").join(texts.select("line", "texts"), "line", "left"))
    # the rarest line names the document, as others may be shared within a part of the host
    named = (own.groupBy("row_id").agg(F.sum("words").alias("own"), F.max("n_words").alias("n_words"),
                                       F.min(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "first")).alias("name"))
             .where(F.col("own") >= LEAST_OWN * F.col("n_words")).select("row_id", F.col("name.first").alias("document")))
    frequent = (places.where("long").join(named, "row_id", "left").select("line", "limit", "document").distinct()
                .groupBy("line", "limit").count().where("count > limit").select("line"))
    return places.join(frequent, "line").select("row_id", "line", "words")


def assess(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with its counts and verdict.

    Returns ``doc_id``, ``text_hash``, ``host`` (hash of the source), the counts, ``boilerplate``
    (hashes of the lines above the limit, with the host; null if none), ``boilerplate_words`` (the
    words in them), ``base_failed`` and ``kept``. A null text has no words; rows without a source form one
    host. Repeated rows each give a row.
    """
    s = _statistics(F.coalesce("text", F.lit("")))
    rows = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("source").alias("host"), s.alias("s"))
        .select("doc_id", "text_hash", "host", "s.*",
                F.monotonically_increasing_id().alias("row_id")), "text-statistics")
    lost = _boilerplate(rows).groupBy("row_id").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (rows.drop("lines").join(lost, "row_id", "left").drop("row_id")
            .fillna(0, ["boilerplate_words"]).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= LEAST_LEFT * F.col("n_words"))))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, without the lines above the limit.

    Where lines are taken out, ``n_chars`` is counted anew; everything else stays as it is.
    """
    found = assess(docs).where(~F.col("kept") | F.col("boilerplate").isNotNull()).dropDuplicates(["doc_id", "text_hash", "host"])
    text, host = docs["text"], F.xxhash64(docs["source"])
    same = (docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(text) == found["text_hash"]) & (host == found["host"]))
    own = lambda line: ~F.array_contains(found["boilerplate"], F.xxhash64(host, _line_hash(line)))
    rest = F.when(found["boilerplate"].isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), own), "\n"))
    columns = [rest.alias("text") if c == "text" else docs[c] for c in docs.columns]
    out = docs.join(found, same, "left").where(found["kept"].isNull() | found["kept"])
    if "n_chars" not in docs.columns:
        return out.select(*columns)
    changed = found["boilerplate"].isNotNull().alias("changed")
    whole = out.select(F.struct(*columns).alias("doc"), changed)
    chars = F.when(F.col("changed"), F.length("doc.text").cast("long")).otherwise(F.col("doc.n_chars")).alias("n_chars")
    return whole.select(*(chars if c == "n_chars" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return assess(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words")
