"""How much the sources of a corpus differ in the words they use, language by language.

1. Each task splits its texts into terms with Arrow's compute functions and adds
   them up by language, source and term, so that only counts are shuffled.
2. Terms in enough documents of their language are kept. A group's use of a kept
   term is its smoothed share in billionths, in whole numbers throughout.
3. The kept terms of a language are dealt out to shards. A shard holds one column
   of shares per source and adds up the differences of every two columns; the
   shards' sums make the divergence of the sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.sources.tables import stored

#: Terms are runs of letters: A-Z, a-z and everything beyond ASCII. This is what stands between them.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 8 << 20
HELD_COUNTS = 500_000
SHARD_CELLS = 1 << 17
#: The share of a term in billionths, counting ``smoothing`` more uses of every kept term.
SHARE = "1 + (1000000000BD * (cast({n} as decimal(20, 0)) + {smoothing})) div (cast({total} as decimal(20, 0)) + {smoothing} * cast(n_terms as decimal(20, 0)))"
GROUP = ["lang", "source"]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def _term_counts(texts: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Table:
    """Uses of each term (``n``) and documents with it (``docs``) by group; each group also has an empty term, used nowhere."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    terms = split.flatten().dictionary_encode()
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    by_text = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    by_group = pa.table({
        "lang": lang.indices.take(by_text["row"]), "source": source.indices.take(by_text["row"]), "term": by_text["term"], "n": by_text["count_all"],
    }).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
    used = pa.table({
        "lang": lang.dictionary.take(by_group["lang"]), "source": source.dictionary.take(by_group["source"]),
        "term": terms.dictionary.take(by_group["term"]), "n": by_group["n_sum"], "docs": by_group["n_count"],
    })
    groups = pa.table({"lang": lang.cast(pa.string()), "source": source.cast(pa.string())}).group_by(GROUP).aggregate([])
    zero = pa.array(np.zeros(len(groups), np.int64))
    marks = pa.table({"lang": groups["lang"], "source": groups["source"], "term": pa.repeat("", len(groups)), "n": zero, "docs": zero})
    return pa.concat_tables([used.filter(pc.not_equal(used["term"], "")), marks])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's texts, added up as long as they fit ``HELD_COUNTS``."""
    held, size = [], 0
    for part in _slices(batches):
        held.append(_term_counts(*part.columns))
        size += len(held[-1])
        if size > HELD_COUNTS:
            merged = _merged(held)
            held, size = [merged], len(merged)
            if 2 * size > HELD_COUNTS:
                yield from merged.to_batches(100_000)
                held, size = [], 0
    if held:
        yield from _merged(held).to_batches(100_000)


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _differences(shard: pa.Table) -> pa.Table:
    """For every two sources of a shard the sum of the differences between their shares.

    A row without a term holds the share that its source gives each term it does not use.
    """
    unused = shard.filter(pc.is_null(shard["term"]))
    sources = unused["source"].combine_chunks()
    used = shard.filter(pc.is_valid(shard["term"]))
    terms = used["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unused["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(used["source"], sources).to_numpy(), terms.indices.to_numpy()] = used["share"].to_numpy()
    sums = np.stack([np.abs(shares - one).sum(axis=1) for one in shares])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.repeat(shard["lang"][0], len(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": pa.array(sums[one, other], pa.int64())})


def source_divergence(documents: DataFrame, least_documents: int = 30, smoothing: int = 5, most_terms: int = 50,
                      text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The other sources of each source's language by divergence, and the terms that each source uses more than its language does.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. With
    part ``pair`` the item is another source and the value the sum of the
    differences between both sources' shares over all kept terms, in billionths.
    With part ``term`` the item is one of the ``most_terms`` terms whose share
    exceeds the language's by the most. Ranks run from the largest value, equal
    ones in the order of their items. A term is kept if ``least_documents``
    documents of its language have it.

    A null text, language or source is empty. A source without terms has all
    terms at the smoothed share; a language without kept terms has pairs of value
    0 and no terms. Repeated rows count each time. Other columns are ignored; an
    empty table gives no rows.
    """
    plain = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = plain.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    counts = stored(counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs")
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept_terms")

    groups = counts.where("term = ''").select(*GROUP).join(used.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").fillna(0, ["total"])
    sizes = used.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")).join(sizes, "lang", "left").fillna(0, ["n_terms"])
    shards = F.ceil(F.greatest(F.col("n_terms") * F.col("n_sources"), F.lit(1)) / SHARD_CELLS).cast("int")
    groups = stored(groups.join(langs.withColumn("shards", shards), "lang"), "groups")

    share = lambda n, total: F.expr(SHARE.format(n=n, total=total, smoothing=smoothing))
    shares = used.join(groups, GROUP).withColumn("share", share("n", "total"))
    columns = shares.select("lang", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"), "source", "term", "share")
    unused = F.when(F.col("n_terms") > 0, share("0", "total")).otherwise(0)
    floors = groups.select("lang", F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"), "source", F.lit(None).cast("string").alias("term"), unused.alias("share"))
    sums = columns.union(floors).groupBy("lang", "shard").applyInArrow(_differences, "lang string, source string, item string, value long")
    pairs = sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    terms = shares.select(*GROUP, F.col("term").alias("item"), (F.col("share") - share("lang_n", "lang_total")).alias("value")).where("value > 0")

    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= most_terms))
