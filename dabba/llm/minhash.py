"""Near-duplicates of texts by b-bit MinHash, confirmed on full shingle sets.

A text's shingles are the runs of ``shingle`` neighbouring words, A-Z lower-cased. Two texts are
linked if the Jaccard similarity of their shingle sets is at least ``percent`` hundredths. A text
with fewer words is one shingle; a text without words (or null) is linked with nothing.

1. Texts with equal sets form a class; everything below works on one row per class.
2. 256 minima per class are cut into 42 bands. Classes that agree in a band meet in a bucket; at
   similarity 0.8 two classes miss each other in all bands about three times in a million.
3. In each bucket the class that meets most others, over all its buckets, is the hub, and every other
   class is compared with it; those left without a link get a second hub. In a group of copies with a
   common origin that is the class nearest to the origin: copies with edits of their own are nearer to it
   than to each other, so the group is joined in about as many comparisons as it has classes.
4. Before full sets are read, the two low bits that each minimum leaves behind estimate a pair's
   similarity, corrected for bits that agree by chance. Pairs without a hub go on only if they could reach
   the limit within four and a half standard errors.
5. A class that is not linked with its hub may still be linked with others that lie near the same hub.
   Two sets can only be similar then if both have a shingle that the hub lacks, or if both lack one of
   the hub's and are small enough. Classes of different components that meet in such a shingle are
   compared by what sets them apart from the hub, so copies with edits of their own never form pairs.
   The few classes of a bucket that lie far from its hub are compared with the whole bucket.

No link between different texts is lost beyond the chance in 2. Rows that repeat id and text stay rows
of their own; ties between ids go to the smallest, nulls last; texts of any length are read whole; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.components import connected_components
from dabba.llm.membership import key_bitmap, with_maybe
from dabba.llm.storage import compacted
from dabba.llm.words import in_parts, mix, shingle_hashes, word_hashes

HASHES = 256
BANDS, ROWS = 42, 6
CHANCE = 0.25  # two bits agree by chance once in four times
SHINGLE_WORDS = 5
PERCENT = 80
HUB_ROUNDS = 2
NEAR = 0.4  # a class at least this similar to its hub is told by how it differs from it
_FOLDS = 16
_BLOCK = 2**18

_FINGERPRINT = "struct<n_shingles: long, set_key: binary, bands: array<long>, bits: array<long>>"


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, in one array, and where each text's start."""
    words, starts = word_hashes(texts, lower=True)
    runs = shingle_hashes(words, shingle)
    sets = []
    for first, past in zip(starts[:-1], starts[1:]):
        if past - first >= shingle:
            sets.append(np.unique(runs[first : past - shingle + 1]))
        else:
            size = int(past - first)
            sets.append(shingle_hashes(words[first:past], size) + np.uint64(size) if size else words[:0])
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate([*sets, words[:0]]), ends


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``HASHES`` minima for each non-empty set; ``starts`` has one entry more than there are sets."""
    random = np.random.default_rng(7)
    flips = random.integers(0, 2**32, HASHES, np.uint32)
    factors = random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((HASHES, len(starts) - 1), np.uint32)
    at = 0
    while at < len(starts) - 1:  # blocks that fit the processor's cache
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK, "right")) - 1)
        part, cuts = low[starts[at] : starts[upto]], starts[at:upto] - starts[at]
        for k in range(HASHES):
            out[k, at:upto] = np.minimum.reduceat((part ^ flips[k]) * factors[k], cuts)
        at = upto
    return out


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 packed into 64-bit integers."""
    packed = np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.int64)


def _lists(table: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list column of ``n`` rows with the rows of ``table`` at ``rows`` and empty lists elsewhere."""
    sizes = np.zeros(n + 1, np.int64)
    sizes[rows + 1] = table.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(table.ravel()))


def _fingerprint(shingle: int):
    def fingerprint(texts: pa.Array) -> pa.Array:
        values, ends = shingle_sets(texts, shingle)
        sizes = np.diff(ends)
        full = np.flatnonzero(sizes)
        starts = np.append(ends[full], len(values))
        keys = [b""] * len(texts)
        bands, bits = np.zeros((0, BANDS), np.int64), np.zeros((0, HASHES // 32), np.int64)
        if len(full):
            halves = [np.add.reduceat(mix(values + np.uint64(salt)), starts[:-1]) for salt in (1, 2)]
            for i, key in zip(full, np.stack(halves, axis=1)):
                keys[i] = key.tobytes()
            minima = _minima(values, starts)
            columns = []
            for band in range(BANDS):
                total = np.full(len(full), band, np.uint64)
                for row in minima[band * ROWS : (band + 1) * ROWS]:
                    total = mix(total * np.uint64(3) + row)
                columns.append(total.view(np.int64))
            bands = np.stack(columns, axis=1)
            bits = np.concatenate([_pack(minima.T & 1), _pack((minima.T >> 1) & 1)], axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(keys, pa.binary()), _lists(bands, full, len(texts)), _lists(bits, full, len(texts))],
            ["n_shingles", "set_key", "bands", "bits"],
        )

    return F.arrow_udf(lambda texts: in_parts(fingerprint, texts), _FINGERPRINT)


def _sorted_sets(shingle: int):
    def sets(texts: pa.Array) -> pa.Array:
        values, ends = shingle_sets(texts, shingle)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))

    return F.arrow_udf(lambda texts: in_parts(sets, texts), "array<long>")


def _folded(sets: pa.Array) -> pa.Array:
    """Bitmaps of ``64 * _FOLDS`` bits, in which every hash of a set has its bit; some share one."""
    sizes = np.diff(sets.offsets.to_numpy())
    values = sets.flatten().to_numpy().view(np.uint64)
    bits = np.zeros((len(sets), _FOLDS), np.uint64)
    place = (np.repeat(np.arange(len(sets)), sizes), (values >> np.uint64(6)) % np.uint64(_FOLDS))
    np.bitwise_or.at(bits, place, np.uint64(1) << (values & np.uint64(63)))
    return _lists(bits.view(np.int64), np.arange(len(sets)), len(sets))


def _at_most_shared(left: str, right: str, size_left: str, size_right: str) -> Column:
    """No two sets with these bitmaps and sizes have more in common: their union fills at least its bits."""
    union = sum(F.bit_count(F.col(left)[i].bitwiseOR(F.col(right)[i])) for i in range(_FOLDS))
    return F.col(size_left) + F.col(size_right) - union


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity of two sets from the packed low bits of their minima."""
    half = HASHES // 64
    differ = sum(
        F.bit_count(left[i].bitwiseXOR(right[i]).bitwiseOR(left[i + half].bitwiseXOR(right[i + half])))
        for i in range(half)
    )
    return (F.lit(1.0) - differ / HASHES - CHANCE) / (1 - CHANCE)


def _may_link(left: Column, right: Column, percent: int) -> Column:
    agree = percent / 100 * (1 - CHANCE) + CHANCE
    error = (agree * (1 - agree) / HASHES) ** 0.5 / (1 - CHANCE)
    return estimated_similarity(left, right) >= percent / 100 - 4.5 * error


def _similar(common: Column, left: Column, right: Column, percent: int) -> Column:
    """Whether sets of ``left`` and ``right`` shingles with ``common`` shared ones are linked."""
    return (100 + percent) * common >= percent * (left + right)


def _differences(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """``pairs`` (a, b) with the shingles that only a or only b has, and both sizes."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = compacted(nodes.join(classes.select("node", "text_key"), "node"))
    texts = docs.select(F.col(text_col).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    texts = with_maybe(texts, "text_key", key_bitmap(wanted, "text_key"), "maybe").where("maybe")
    texts = texts.join(wanted, "text_key").dropDuplicates(["node"])
    sets = compacted(texts.select("node", _sorted_sets(shingle)("text").alias("set")))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"
    )
    return both.select(
        "a", "b", F.size("set_a").alias("size_a"), F.size("set_b").alias("size_b"),
        F.array_except("set_a", "set_b").alias("only_a"), F.array_except("set_b", "set_a").alias("only_b"),
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``group_key`` and ``text_key``.

    ``component_id`` is the smallest id that links reach from the document, itself included.
    ``group_key`` names the group also where ids are null or repeated.
    """
    text = F.col(text_col)
    found = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("text_key"), _fingerprint(shingle)(text).alias("f"))
    # A document without words is a node of its own.
    own = F.unhex(F.md5(F.concat(F.lit("id "), F.coalesce(F.col("id").cast("string"), F.lit("")))))
    prints = compacted(
        found.select("id", "text_key", "f.*").withColumn("node", F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(own)).drop("set_key")
    )
    classes = compacted(
        prints.where("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min("id").alias("least_id"),
            F.min("text_key").alias("text_key"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        )
    )
    links = _links(classes, docs, text_col, shingle, percent)
    roots = connected_components(links)
    grouped = classes.select("node", "least_id").join(roots, "node")
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = grouped.join(least, "root").select("node", "root", "component_id")
    known = classes.select("node", "least_id").join(linked, "node", "left")
    known = known.select("node", F.coalesce("root", "node").alias("group_key"), F.coalesce("component_id", "least_id").alias("component_id"))
    return (
        prints.select("id", "n_shingles", "node", "text_key")
        .join(known, "node", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
            F.coalesce("group_key", "node").alias("group_key"),
            "text_key",
        )
    )


def _links(classes: DataFrame, docs: DataFrame, text_col: str, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of linked classes that connect all classes which any links connect."""
    bands = classes.select(F.explode("bands").alias("band"))
    shared = key_bitmap(bands.groupBy("band").count().where("count > 1"), "band")
    members = classes.select("node", "bits", F.explode("bands").alias("band"))
    members = with_maybe(members, "band", shared, "maybe").where("maybe").drop("maybe")
    # The bitmap lets some lone members through.
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = compacted(members.join(crowded, "band"))
    members = compacted(members.drop("n").join(members.groupBy("node").agg(F.sum("n").alias("met")), "node"))

    linked = _similar(F.col("size_a") - F.size("only_a"), F.col("size_a"), F.col("size_b"), percent)
    told, left = [], members
    for _ in range(HUB_ROUNDS):
        hubs = _common_hubs(members, left.groupBy("band").agg(F.max(F.struct("met", "node", "bits")).alias("hub")))
        placed = members.join(hubs.select("band", F.col("hub.node").alias("hub"), F.col("hub.bits").alias("hub_bits")), "band")
        placed = placed.withColumn("near", estimated_similarity(F.col("bits"), F.col("hub_bits")) >= NEAR).drop("hub_bits")
        placed = compacted(placed.where("node <> hub"))
        pairs = compacted(placed.where("near").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
        told.append((placed, compacted(_differences(pairs, classes, docs, text_col, shingle).withColumn("linked", linked))))
        joined = told[-1][1].where("linked").select(F.col("a").alias("node"), F.col("b").alias("hub"))
        left = placed.select("band", "node", "met", "bits", "hub").join(joined, ["node", "hub"], "left_anti").drop("hub")

    links = told[0][1].where("linked").select("a", "b")
    for _, more in told[1:]:
        links = links.union(more.where("linked").select("a", "b"))
    roots = compacted(connected_components(links).distinct())
    placed, near = told[0]
    met = _met_near_hub(near, roots, percent).union(_met_far_from_hub(placed, roots, percent)).distinct()
    rest = _differences(compacted(met), classes, docs, text_col, shingle)
    return compacted(links.union(rest.where(linked).select("a", "b")))


def _common_hubs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """``hubs`` (band, hub) with a hub that lies near one that meets more classes replaced by that.

    The buckets of one large group thus share a hub, and each class is compared with it once.
    """
    hubs = compacted(hubs)
    seen = members.join(hubs.select(F.col("hub.node").alias("node")).distinct(), "node", "left_semi").join(hubs, "band")
    seen = seen.where(estimated_similarity(F.col("bits"), F.col("hub.bits")) >= NEAR)
    best = seen.groupBy("node").agg(F.max("hub").alias("best"))
    return hubs.join(best, F.col("hub.node") == F.col("node"), "left").select("band", F.coalesce("best", "hub").alias("hub"))


def _with_root(rows: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """``rows`` with ``root``, the component that ``node`` belongs to so far."""
    known = roots.select(F.col("node").alias(node), "root")
    return rows.join(known, node, "left").withColumn("root", F.coalesce("root", node))


def _met_near_hub(near: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes near one hub that can be linked although one of them is not linked with the hub."""
    fold = F.arrow_udf(_folded, "array<long>")
    rows = _with_root(near, roots, "a").select(
        "a", "b", "root", "linked", "size_a", "size_b", "only_a", "only_b",
        fold("only_a").alias("extra_bits"), fold("only_b").alias("lacks_bits"),
    )
    rows = compacted(rows.withColumn("common", F.col("size_a") - F.size("only_a")))
    # Without an extra shingle in common, both consist of the hub's shingles for the most part, and one of
    # them is smaller than the hub; of what that one lacks, its partner lacks more than this share too.
    trimmed = rows.where(100 * F.col("common") >= percent * F.col("size_a"))
    lacking = F.slice("only_b", F.lit(1), F.ceil(F.size("only_b") * F.lit(percent / (100 + percent))).cast("int"))
    keys = ["b", "shingle", "extra"]
    # Bitmaps of fixed size go along with each shingle: sets would grow with the square of a text's length.
    told = ["a", "root", "size_a", "common", "extra_bits", "lacks_bits", F.size("only_a").alias("extras"), F.size("only_b").alias("lacks")]
    base = ["b", "size_b", "linked", *told]
    extra = rows.select(*base, F.explode("only_a").alias("shingle"), F.lit(True).alias("extra"))
    probes = extra.union(trimmed.select(*base, F.explode("only_b"), F.lit(False))).where("not linked")
    index = extra.union(trimmed.where("size_a < size_b").select(*base, F.explode(lacking), F.lit(False)))
    mixed = index.groupBy(*keys).agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    index, probes = index.join(mixed.select(*keys), keys), probes.join(mixed.select(*keys), keys)
    told = ["a", "root", "size_a", "common", "extra_bits", "lacks_bits", "extras", "lacks"]
    x = probes.select(*keys, "size_b", *[F.col(c).alias(f"{c}_x") for c in told])
    y = index.select(*keys, *[F.col(c).alias(f"{c}_y") for c in told])
    # Shared are the hub's shingles that neither lacks, and the extra ones that both have.
    lost = F.col("lacks_x") + F.col("lacks_y") - _at_most_shared("lacks_bits_x", "lacks_bits_y", "lacks_x", "lacks_y")
    shared = F.col("size_b") - lost + _at_most_shared("extra_bits_x", "extra_bits_y", "extras_x", "extras_y")
    fits = F.col("extra") | _similar(F.least("common_x", "common_y"), F.col("size_a_x"), F.col("size_a_y"), percent)
    met = x.join(y, keys).where("root_x <> root_y").where(fits).where(_similar(shared, F.col("size_a_x"), F.col("size_a_y"), percent))
    return met.select(F.least("a_x", "a_y").alias("a"), F.greatest("a_x", "a_y").alias("b")).distinct()


def _met_far_from_hub(placed: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket's classes of which one lies far from the hub, if their bits may link them."""
    rows = _with_root(placed, roots, "node").select("band", "node", "bits", "root", "near")
    far = rows.where("not near").select("band", F.col("node").alias("x"), F.col("bits").alias("bits_x"), F.col("root").alias("root_x"))
    met = far.join(rows, "band").where("root_x <> root").where(_may_link(F.col("bits_x"), F.col("bits"), percent))
    return met.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one row of each group of linked texts, the one with the smallest id.

    Only rows whose text belongs to a group of several rows are shuffled; all others, those without
    a word among them, pass straight through.
    """
    rows = compacted(near_duplicates(docs, id_col, text_col, **how).where("n_shingles > 0").withColumnRenamed(id_col, "_id"))
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "text_key")).alias("first")
    groups = rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("n"), first).where("n > 1")
    stays = F.struct(F.col("_id").isNull().alias("none"), "_id", "text_key").eqNullSafe(F.col("first"))
    members = compacted(rows.join(groups, "group_key").select("_id", "text_key", stays.alias("_stays")).distinct())
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("own_key"))
    keyed = with_maybe(keyed, "own_key", key_bitmap(members, "text_key"), "maybe")
    told = keyed.where("maybe").join(
        members, (F.col("own_key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("_id")), "left"
    )
    copy = F.row_number().over(Window.partitionBy("own_key", "id").orderBy(F.lit(1)))
    told = told.withColumn("copy", copy).where("_stays is null or (_stays and copy = 1)")
    return keyed.where("not maybe").select("row.*").union(told.select("row.*"))
