"""How far the sources of a corpus differ in their words.

Equal texts of a language are collapsed to one with its number of copies in each source, so that
every different text is moved and cut into terms once, however often it was copied. Its terms then
count as often as it has copies.

Each source is described by the smoothed share that every kept term of its language has in it. Two
sources share few of all terms, so their distance is put together from sparse parts: what it would
be if neither had any term, what the terms of each one change in that, and a correction for the
terms that both have. All parts are whole numbers, so the sum is exactly that over all terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silokit.llm.bpe import gather, slices
from silokit.llm.tables import read, stored

#: What stands between terms: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS, TOP_TERMS = 10, 10
SCALE = 1_000_000_000
SLICE_CHARS, PART_ENTRIES, STEP_PAIRS = 8 << 20, 1 << 17, 1 << 21


def share(count, size, terms) -> Column:
    """Smoothed share of a term, in billionths and from 1 on; decimals keep large products exact."""
    wide = lambda c: F.col(c).cast("decimal(20,0)") if isinstance(c, str) else F.lit(c).cast("decimal(20,0)")
    return F.expr("1L") + F.call_function("div", wide(count) * SCALE + 2 * SCALE, wide(size) + 2 * wide(terms))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys and the sum of each array of whole numbers over them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _term_counts(batches):
    """Occurrences and documents of the terms in rows of (``text``, ``copies``), by source."""
    for batch in batches:
        for a, b in slices(pc.binary_length(batch.column("text")).to_numpy(), SLICE_CHARS):
            part = batch.slice(a, b - a)
            lists = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), BETWEEN_TERMS)
            words = lists.flatten().dictionary_encode()
            terms, code = words.dictionary, words.indices.to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            key, times = _sums(row * len(terms) + code, np.ones(len(code), np.int64))
            row, code = key // max(1, len(terms)), key % max(1, len(terms))
            # each term of a text stands once for every source that has the text
            held = part.column("copies").value_lengths().to_numpy().astype(np.int64)
            group, number = (part.column("copies").flatten().field(f).to_numpy() for f in ("group_id", "n"))
            ids, group = np.unique(group, return_inverse=True)
            at = gather(np.arange(len(group)), (np.cumsum(held) - held)[row], held[row])
            code, times = np.repeat(code, held[row]), np.repeat(times, held[row])
            key, n, docs = _sums(group[at] * len(terms) + code, times * number[at], number[at])
            yield pa.RecordBatch.from_arrays([pa.array(ids[key // max(1, len(terms))]), terms.take(pa.array(key % max(1, len(terms)))),
                                              pa.array(n), pa.array(docs)], names=["group_id", "term", "n", "docs"])


def term_counts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(``group_id``, ``term``, ``n``, ``docs``): how often and in how many documents of a source each term
    stands. Equal texts of a language are cut into terms once."""
    rows = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")).join(groups, ["lang", "source"])
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("group_id", "n")).alias("copies")))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    found = (texts.join(copies, ["lang", "digest"]).select("text", "copies")
             .mapInArrow(_term_counts, "group_id long, term string, n long, docs long"))
    return found.where("term <> ''").groupBy("group_id", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _common(part: pa.Table) -> pa.Table:
    """What the terms that two sources share change in the sum of the parts of each alone."""
    part = part.sort_by("term")
    term = part.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    group, p, none = (part.column(c).to_numpy() for c in ("group_id", "p", "p_none"))
    ends = np.searchsorted(term, term, "right")
    after = ends - np.arange(len(term)) - 1  # entries of the same term that follow
    out = []
    for first, last in slices(after, STEP_PAIRS):
        i = np.repeat(np.arange(first, last), after[first:last])
        j = gather(np.arange(len(term)), np.arange(first, last) + 1, after[first:last])
        change = (_distance(p[i], p[j]) - _distance(p[i], none[j]) - _distance(none[i], p[j])
                  + _distance(none[i], none[j]))
        ids, code = np.unique(np.concatenate([group[i], group[j]]), return_inverse=True)
        i, j = code[:len(i)], code[len(i):]
        pair, value = _sums(np.minimum(i, j) * len(ids) + np.maximum(i, j), change)
        out.append(pa.table({"a": ids[pair // max(1, len(ids))], "b": ids[pair % max(1, len(ids))], "value": value}))
    return pa.concat_tables(out)


def _pair_values(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``value``): distance of every two sources of a language, ``a < b``."""
    a, b = (groups.select("lang", "terms", F.col("group_id").alias(x), F.col("p_none").alias(f"{x}_none")) for x in "ab")
    empty = (a.join(b.drop("terms"), "lang").where("a < b")
             .select("a", "b", (F.col("terms") * distance(F.col("a_none"), F.col("b_none"))).alias("value")))
    levels = entries.groupBy("lang", F.col("group_id").alias("x"), "p", "p_none").agg(F.count("*").alias("n"))
    change = distance(F.col("p"), F.col("b_none")) - distance(F.col("p_none"), F.col("b_none"))
    alone = (levels.join(b, "lang").where("x <> b")
             .select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b"), (F.col("n") * change).alias("value")))
    parts = 1 + entries.count() // PART_ENTRIES
    both = (entries.select("lang", "term", "group_id", "p", "p_none", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"))
            .groupBy("lang", "part").applyInArrow(_common, "a long, b long, value long"))
    return empty.unionByName(alone).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and the terms that mark each source, for ``lang`` and ``source``.

    Rows of ``part`` 'pair' give the distance (``value``) to every other source (``item``) of the
    language, those of 'term' the ``top`` terms that the source has more often than its language. Both
    are ranked by falling value, then by item. Terms in fewer than ``min_documents`` documents of the
    language are left out. Null texts, languages and sources count as empty strings; repeated rows
    count as documents of their own, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sources = stored(docs.select("lang", "source").distinct().withColumn("group_id", F.monotonically_increasing_id()), "sources")
    whole = Window.partitionBy("lang", "term")
    held = (term_counts(docs, sources).join(sources, "group_id")
            .select("lang", "source", "group_id", "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(whole).alias("docs")))
    held = stored(held.where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    langs = (held.groupBy("lang", "term").agg(F.any_value("lang_n").alias("lang_n"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size")))
    sizes = held.groupBy("group_id").agg(F.sum("n").alias("size"))
    groups = (sources.join(sizes, "group_id", "left").join(langs, "lang", "left")
              .fillna(0, ["size", "terms", "lang_size"]))
    # a language without terms has no shares; its sources do not differ
    groups = stored(groups.withColumn("p_none", F.when(F.col("terms") > 0, share(0, "size", F.greatest("terms", F.lit(1)))).otherwise(1)), "shares-of-none")
    entries = stored(held.join(groups.drop("lang", "source"), "group_id")
                     .select("lang", "source", "term", "group_id", "p_none", share("n", "size", "terms").alias("p"),
                             share("lang_n", "lang_size", "terms").alias("q")), "shares")
    pairs = _pair_values(entries, groups).select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("of"), "value")
    own = groups.select(F.col("group_id").alias("a"), "lang", "source")
    other = groups.select(F.col("group_id").alias("b"), F.col("source").alias("item"))
    pairs = (pairs.select("of.*", "value").join(own, "a").join(other, "b")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = (entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           distance(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (terms.withColumn("rank", rank).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", rank)))


#: The same result as ``source_divergence``, over all terms of every pair.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
         unnest(list_filter(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                               '[\x00-\x40\x5B-\x60\x7B-\x7F]+'), lambda w: w <> '')) as term
  from documents),
groups as (select distinct coalesce(lang, '') as lang, coalesce(source, '') as source from documents),
kept as (select lang, term, count(*) as n from docs group by lang, term having count(distinct doc) >= 10),
langs as (select lang, count(*) as v, sum(n) as n from kept group by lang),
held as (select lang, source, term, count(*) as n from docs semi join kept using (lang, term) group by all),
sizes as (select lang, source, sum(n) as n from held group by all),
shares as (
  select g.lang, g.source, k.term, coalesce(h.n, 0) as n,
         1 + 1000000000 * (coalesce(h.n, 0) + 2) // (coalesce(s.n, 0) + 2 * l.v) as p,
         1 + 1000000000 * (k.n + 2) // (l.n + 2 * l.v) as q
  from groups g join kept k using (lang) join langs l using (lang)
  left join held h on h.lang = g.lang and h.source = g.source and h.term = k.term
  left join sizes s on s.lang = g.lang and s.source = g.source),
pairs as (
  select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) as value
  from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all),
ranked as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
  union all
  select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from shares where n > 0 and p > q)
select lang, source, part, item, cast(value as bigint) as value,
       row_number() over (partition by lang, source, part order by value desc, item) as rank
from ranked qualify part = 'pair' or rank <= 10
"""


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, and their marking terms."""
    return divergence(read(spark, folder, "documents"))
