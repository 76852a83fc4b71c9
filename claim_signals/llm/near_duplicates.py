"""Groups of documents that are nearly the same, by their runs of words.

1. One hash function orders the distinct word runs of a document; the ``KEPT``
   smallest hashes are its sketch. Documents with equal sets are one class,
   represented by the smallest key.
2. Inverted lists: every ``RUN`` successive values of a sketch, taken as a ring,
   are a key under which the class is listed. Two sets with a likeness of 0.8
   have at least four shared values for every one that differs, so somewhere
   on the ring there are ``RUN`` shared ones in a row. (Where a set is larger
   than its sketch, they lie within both sketches but for a chance below one in
   a million.)
3. Each list is sorted by the value that follows the run, and each class is
   held against its neighbour and a smallest class of the list. The sketch of
   the union drops clear misses and the full sets confirm each link exactly.
   This joins most of what belongs together with about 2 n comparisons in a list
   of n classes.
4. Where a list still holds several groups, all their members are compared, by
   their sketches. Groups that may have a link between them form a cluster, and
   within a cluster the full sets of all members of different groups are
   compared. Both steps work on blocks of bounded size, each against every other,
   and give only as many links as it takes to join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.functions.batches import stretches
from claim_signals.functions.graph import components
from claim_signals.llm.memory import tidy
from claim_signals.llm.words import mix, shingle_sets
from claim_signals.sources.tables import stored

KEPT = 64
RUN = 3
MARGIN = 0.25  # four standard errors of an estimate from 64 values
BLOCK_VALUES = 1 << 17  # compared at once with as many others


def _binary(values: np.ndarray) -> bytes:
    return values.astype("<u8").tobytes()


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, 128-bit signature and sketch, and the keys of the inverted lists with the value after each."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, kept = [], [], []
            for values in shingle_sets(batch.column(1), width):
                sizes.append(len(values))
                signatures.append(None if not len(values) else _binary(np.array([values.sum(), mix(values).sum()])))
                kept.append(_binary(values[:KEPT]))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(kept, pa.binary())],
                                  names=["id", "n_shingles", "signature", "sketch"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(tidy(sketch), f"id {id_type}, n_shingles long, signature binary, sketch binary")


def _lists(classes: DataFrame) -> DataFrame:
    """A row for each list that a class stands in."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, following = [], []
            for sketch in batch.column("sketch").to_pylist():
                ring = np.frombuffer(sketch, "<u8")
                around = ring[np.arange(len(ring) + RUN) % len(ring)]
                run = sum(around[i : i + len(ring)] * np.uint64(2 * i + 0x9E3779B97F4A7C15) for i in range(RUN))
                keys.append(mix(run).view(np.int64))
                following.append(around[RUN:].view(np.int64))
            counts = [len(k) for k in keys]
            rows = np.repeat(np.arange(len(counts)), counts)
            join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
            yield pa.record_batch([join(keys), join(following), batch.column("id").take(pa.array(rows)), batch.column("n_shingles").take(pa.array(rows))],
                                  names=["list", "following", "id", "n_shingles"])

    id_type = classes.schema["id"].dataType.simpleString()
    return classes.select("id", "n_shingles", "sketch").mapInArrow(tidy(listed), f"list long, following long, id {id_type}, n_shingles long")


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (``a``, ``b``) of sorted list rows: each with the one before it and with the smallest class of its list so far.

    The rows at either end of the partition, and the smallest classes there,
    come out as well, without ``b``: their lists may go on in the next partition.
    So do, without ``following`` too, the rows of lists that have or may have more than two.
    """
    def ends(rows: pa.RecordBatch, following: bool = True) -> pa.RecordBatch:
        none = pa.nulls(rows.num_rows, rows.column("id").type)
        place = rows.column("following") if following else pa.nulls(rows.num_rows, pa.int64())
        return pa.record_batch([rows.column("list"), place, rows.column("n_shingles"), rows.column("id"), none], names=names)

    names, open_rows = ["list", "following", "n_shingles", "a", "b"], None
    for batch in batches:
        if not batch.num_rows:
            continue
        begins = open_rows is None
        rows = batch if begins else pa.Table.from_batches([open_rows, batch]).combine_chunks().to_batches()[0]
        lists, sizes, ids = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("list", "n_shingles", "id"))
        new = np.concatenate(([True], lists[1:] != lists[:-1]))
        stretch, rank = np.cumsum(new) - 1, np.unique(ids, return_inverse=True)[1]
        order = np.lexsort((rank, stretch))
        heads = order[np.flatnonzero(new)]
        each = np.arange(len(lists))
        one, other = np.tile(each, 2), np.concatenate((each - ~new, heads[stretch]))
        fits = (rank[one] != rank[other]) & (100 * np.minimum(sizes[one], sizes[other]) >= percent * np.maximum(sizes[one], sizes[other]))
        pairs = np.unique(np.sort(np.stack((rank[one[fits]], rank[other[fits]])), axis=0), axis=1)
        place = np.zeros(len(ids), np.int64)
        place[rank] = each
        none = pa.nulls(pairs.shape[1], pa.int64())
        yield pa.record_batch([none, none, none, *(rows.column("id").take(pa.array(place[side])) for side in pairs)], names=names)
        many = np.bincount(stretch) > 2
        many[[0, -1]] = True  # may go on in the batches before and after
        yield ends(rows.filter(pa.array(many[stretch] & (each >= rows.num_rows - batch.num_rows))), following=False)
        if begins:
            yield ends(rows.take(pa.array([0, heads[0]])))
        open_rows = rows.take(pa.array([heads[-1], len(lists) - 1]))
    if open_rows is not None:
        yield ends(open_rows)


def _swept(lists: DataFrame, percent: int) -> DataFrame:
    """What :func:`_linked` finds in all lists.

    The sorted lists are cut into ranges of equal size, so one that holds a
    large share of all documents is spread over many tasks.
    """
    id_type = lists.schema["id"].dataType.simpleString()
    place = ["list", "following", "id"]
    return stored(lists.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(
        lambda batches: _linked(batches, percent), f"list long, following long, n_shingles long, a {id_type}, b {id_type}"), "linked")


def _candidates(lists: DataFrame, percent: int, swept: DataFrame | None = None) -> DataFrame:
    """Distinct pairs of classes next to each other in a list, or with a smallest class of it, whose sizes allow the likeness.

    What is left to link after :func:`_swept`, whose result can be given, are the few rows at the ends of its ranges.
    """
    found = _swept(lists, percent) if swept is None else swept
    whole = Window.partitionBy("list")
    row = F.struct(F.col("a").alias("id"), "n_shingles")
    ends = found.where("b is null and following is not null").select("a", "n_shingles", F.lag(row).over(whole.orderBy("following", "a")).alias("before"), F.min(row).over(whole).alias("head"))
    across = ends.where("before is not null").select("a", "n_shingles", F.explode(F.array("before", "head")).alias("other")).where("a <> other.id")
    allowed = 100 * F.least("n_shingles", "other.n_shingles") >= percent * F.greatest("n_shingles", "other.n_shingles")
    across = across.where(allowed).select(F.least("a", "other.id").alias("a"), F.greatest("a", "other.id").alias("b"))
    return found.where("b is not null").select("a", "b").union(across).distinct()


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow the likeness."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                one, other = np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")
                union = np.sort(np.concatenate([one, other]))
                twice = union[1:] == union[:-1]
                distinct = len(union) - int(twice.sum())
                size = min(KEPT, distinct)
                bound = np.unique(union)[size - 1]
                keep.append(int((union[1:][twice] <= bound).sum()) >= (percent / 100 - MARGIN) * size)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = classes.select("id", "sketch")
    id_type = classes.schema["id"].dataType.simpleString()
    joined = pairs.join(sketches.toDF("a", "one"), "a").join(sketches.toDF("b", "other"), "b")
    return joined.mapInArrow(tidy(estimate), f"a {id_type}, b {id_type}")


def _full_sets(named: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The whole set of each of the named documents (``id``, ``values``)."""
    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([packer.compress((t.as_py() or "").encode()) for t in batch.column(1)], pa.binary())], names=["id", "text"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = pa.array([unpacker.decompress(t).decode() for t in part.column(1).to_pylist()], pa.large_string())
                yield pa.record_batch([part.column(0), pa.array([_binary(v) for v in shingle_sets(texts, width)], pa.binary())], names=["id", "values"])

    id_type = documents.schema["id"].dataType.simpleString()
    packed = documents.mapInArrow(tidy(squeeze), f"id {id_type}, text binary")  # texts are shuffled whatever the number of pairs
    return stored(packed.join(named.hint("merge"), "id", "left_semi").mapInArrow(tidy(sets), f"id {id_type}, values binary").dropDuplicates(["id"]), "sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full sets have the likeness."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                one, other = np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = documents.schema["id"].dataType.simpleString()
    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), documents, width)
    joined = pairs.join(full.toDF("a", "one"), "a").join(full.toDF("b", "other"), "b")
    return joined.mapInArrow(tidy(confirm), f"a {id_type}, b {id_type}")


def _spanning(groups: np.ndarray, sizes: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Rows whose links join all groups that have one between them, comparing every two rows of different groups.

    Where a set is only a sketch (``sizes`` counts the whole), the link is one that the sketches allow.
    """
    lengths = np.array([len(s) // 8 for s in sets])
    codes = np.unique(np.frombuffer(b"".join(sets), "<u8"), return_inverse=True)[1]
    starts, held = np.cumsum(lengths) - lengths, np.zeros(len(codes), bool)
    sketched = (lengths == KEPT) & (sizes > KEPT)
    joined, links = groups.copy(), []
    for i in np.flatnonzero(groups != np.bincount(groups).argmax()):  # rows of the largest group meet all others so
        own = codes[starts[i] : starts[i] + lengths[i]]
        held[own] = True
        shared = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = False
        union = lengths + lengths[i] - shared
        near = np.where(sketched | sketched[i], shared >= (percent / 100 - MARGIN) * np.minimum(KEPT, union), 100 * shared >= percent * union)
        near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (joined != joined[i])
        if near.any():
            found, first = np.unique(joined[near], return_index=True)
            links += [(i, j) for j in np.flatnonzero(near)[first]]
            joined[np.isin(joined, found)] = joined[i]
            if (joined == joined[i]).all():
                break
    return links


def _links_between(members: DataFrame, sets: DataFrame, most: int | None, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the groups in each ``list`` of members (``id``, ``n_shingles``, ``group``), by their ``sets`` of ``most`` values each.

    A long list is dealt out to blocks, and every two of them are compared in a task of their own.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            group = rows.column("group").combine_chunks()
            found = _spanning(np.unique(group.to_numpy(zero_copy_only=False), return_inverse=True)[1], rows.column("n_shingles").to_numpy(), rows.column("values").to_pylist(), percent)
            return pa.record_batch([group.take(pa.array([pair[side] for pair in found], pa.int64())) for side in (0, 1)], names=["a", "b"])

        for rows in stretches(batches, place):
            yield links(rows)

    place = ["list", "one", "other"]
    id_type = members.schema["group"].dataType.simpleString()
    amount = F.sum(F.least("n_shingles", F.lit(most)))  # a null is skipped
    mixed = members.groupBy("list").agg(F.ceil(amount / BLOCK_VALUES).cast("int").alias("blocks"), F.min("group").alias("least"), F.max("group").alias("most"))
    dealt = members.join(mixed.where("least <> most").select("list", "blocks"), "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE array_remove(sequence(0, blocks - 1), block) END")
    met = dealt.join(sets, "id").withColumn("with", F.explode(others)).select(
        "list", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "group", "n_shingles", "values")
    return met.repartition(*place).sortWithinPartitions(*place).mapInArrow(tidy(compare), f"a {id_type}, b {id_type}")


def _joined(groups: DataFrame, swept: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The groups (``node``, ``component``), joined where any member of a list has a link to one of another group."""
    grouped = stored(classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("group")), "grouped")
    crowded = swept.where("b is null and following is null").select("list", F.col("a").alias("id")).join(grouped, "id")
    likely = _links_between(crowded, classes.select("id", F.col("sketch").alias("values")), KEPT, percent)
    clusters = components(likely).toDF("group", "list")
    clusters = clusters.union(clusters.select(F.col("list").alias("group"), "list").distinct())  # the smallest node is not listed under itself
    members = stored(grouped.join(clusters, "group"), "members")
    if members.isEmpty():
        return groups
    full = _full_sets(members.select("id"), documents, width)
    return components(groups.toDF("a", "b").union(_links_between(members, full, None, percent)))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document, linking sets of ``width``-word runs that share ``percent`` of their union, directly or through others.

    Columns: the key, ``n_shingles`` (size of the set), ``component_id``
    (smallest key of the group) and ``kept`` (whether the document is that one).

    A null or empty text, or one without words, is a group of its own; one of
    fewer than ``width`` words has its whole sequence as the one run. Rows that
    repeat a key with the same text each appear, in one group. Rows without a
    key are never a group's smallest, and are kept only if no document of the
    group has one. Other columns are ignored; an empty table gives no rows.
    """
    if percent < 75:
        raise ValueError("runs of three shared values are certain only for a likeness of 75 percent or more")
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = stored(_sketches(rows, width), "sketches")
    equal = sketched.where("signature is not null").groupBy("signature").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    copies = stored(equal.where("n > 1").drop("n"), "copies")
    marked = sketched.where("signature is not null and id is not null").join(copies, "signature", "left")
    classes = stored(marked.where("least is null or least = id").select("id", "n_shingles", "sketch").dropDuplicates(["id"]), "classes")
    lists = _lists(classes)
    swept = _swept(lists, percent)
    pairs = stored(_likely(_candidates(lists, percent, swept), classes, percent), "pairs")
    groups = _joined(components(_confirmed(pairs, rows, width, percent)), swept, classes, rows, width, percent)
    found = sketched.join(copies, "signature", "left").withColumn("node", F.coalesce("least", "id")).join(groups, "node", "left")
    group = F.coalesce("component", "node")
    return found.select(F.col("id").alias(key), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns; see :func:`near_duplicates`.

    Rows that repeat a key are one document if their texts are equal, and
    documents of their own if not. Rows without a key stay.
    """
    signed = documents.withColumn("text signature", F.xxhash64(text))
    texts = signed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("text signature").alias("a"), F.max("text signature").alias("b"))
    if not texts.where("a <> b").isEmpty():
        each = signed.where(F.col(key).isNotNull()).select(F.col(key).alias("numbered key"), F.col("text signature").alias("numbered text")).distinct()
        numbers = stored(each.orderBy("numbered key", "numbered text").select("*", F.monotonically_increasing_id().alias("document number")), "numbers")  # in the order of the keys
        match = (F.col(key) == F.col("numbered key")) & (F.col("text signature") == F.col("numbered text"))
        numbered = stored(signed.join(numbers, match, "left").select(*documents.columns, "document number"), "numbered")
        return without_near_duplicates(numbered, width, percent, "document number", text).select(*documents.columns)
    found = near_duplicates(documents, width, percent, key, text).where(F.col(key).isNotNull())
    marked = found.groupBy(key).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    marked = stored(marked.select(F.col(key).alias("marked"), "kept"), "marked")
    match = documents[key] == F.col("marked")
    single = documents.join(marked.select("marked"), match, "left_anti")
    return single.unionByName(documents.join(marked.where("kept").select("marked"), match, "left_semi").dropDuplicates([key]))
