"""Near-duplicate documents: an LSH forest over MinHash signatures, confirmed on whole sets.

1. Every text becomes its set of word shingles and a MinHash signature.  Texts with equal sets
   form one class; only one member of a class goes on, so copies cost nothing more.
2. The signature is cut into several label sequences, one per tree.  Classes that agree on the
   first labels of a tree are a region, the neighbours by longest common prefix.  The depth at
   which a region is read adapts: a crowded region is split by further labels until it is small.
3. Within a region, signatures estimate similarity; pairs that could reach the wanted similarity
   join a cluster.  The first trees find most clusters; the others are read only where a region
   still holds members of several.
4. The whole shingle sets of a cluster meet in one task, which confirms links exactly.  A cluster
   too large for a task is first checked region by region; then whatever is still outside its
   largest component meets the centres of the components, and at last all other members.
5. Confirmed links give connected components.

Deeper regions miss more pairs, so members of crowded regions also meet by their rarest shingles:
two sets at the wanted similarity always share one of those.  The chance that a pair at the wanted
similarity never meets is thus below 2 in 100,000, however many texts are alike.  Rows are never
dropped: each input row gets its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import shingle_set, values, whole_groups
from lodestar.operators.graph import component_labels
from lodestar.session import discard, materialize

TREES = 16
FIRST_TREES = 2
LABELS = 8  # labels of one tree; the deepest a region can be read
REGION = 512  # classes that one task compares with each other
SHINGLES = 1 << 20  # shingles of such classes together
_HASHES = TREES * LABELS
_MARKS = 1 << 26  # bits that tell whose texts are needed; the more marks, the more texts pass in vain
_PLACES = 1 << 20  # counters that order shingles by how rare they are
_FACTORS = np.random.default_rng(20).integers(1, 2**63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set, as 32-bit labels."""
    low = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[None, start : start + 512] * _FACTORS[:, None]
        np.minimum(low, part.min(1), out=low)
    return (low >> np.uint64(32)).astype("<u4")


def base_depth(percent: int) -> int:
    """The most labels a region may ask for while hardly any pair at ``percent`` is missed."""
    depth = 1
    while depth < LABELS and (1 - (percent / 100) ** (depth + 1)) ** TREES < 2e-5:
        depth += 1
    return depth


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per row: its id, its text's hash, the size and hash of its shingle set, and the signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for text in values(batch["text"].cast(pa.binary())):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                if len(shingles):
                    total = (int(shingles.sum()) ^ int(np.bitwise_xor.reduce(shingles)) * 31 + len(shingles)) % 2**64
                    classes.append(total - 2**63)
                    signatures.append(minhash_signature(shingles).tobytes())
                else:
                    classes.append(None)
                    signatures.append(None)
            columns = [batch["doc_id"], batch["place"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(signatures, pa.binary())], ["doc_id", "place", "n_shingles", "class", "signature"]
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("place"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(signed, f"doc_id {kind}, place long, n_shingles long, class long, signature binary")


def _region(tree: Column, signature: Column, depth: int) -> Column:
    return F.xxhash64(tree, F.substring(signature, tree * 4 * LABELS + 1, F.lit(4 * depth)))


def _regions(classes: DataFrame, percent: int, first: int, last: int) -> tuple[DataFrame, DataFrame | None]:
    """(class, region) for the regions of the given trees that hold several components, none of them crowded.

    ``classes``: class, component, load and signature.  Also (class, region) of the crowded regions, if
    any, that had to be read deeper.
    """
    depth = base_depth(percent)
    trees = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("tree")
    open_rows = classes.select("class", "component", "load", "signature", trees).select(
        "class", "component", "load", "tree", _region(F.col("tree"), F.col("signature"), depth).alias("region")
    )
    found = []
    crowd = None
    while True:
        sizes = open_rows.groupBy("region").agg(
            F.count("*").alias("members"), F.sum("load").alias("total"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        sizes = sizes.where("low < high").drop("low", "high")
        shared = materialize(open_rows.join(sizes, "region"))
        crowded = (F.col("members") > REGION) | ((F.col("total") > SHINGLES) & (F.col("members") > 2))
        found.append(shared.where(~crowded).select("class", "region"))
        rest = shared.where(crowded)
        if rest.isEmpty():
            break
        if crowd is None:
            crowd = materialize(rest.select("class", "region"))
        depth += 1
        if depth <= LABELS:
            # Read the crowded regions one label deeper.
            open_rows = rest.select("class", "component", "load", "tree").join(classes.select("class", "signature"), "class")
            region = _region(F.col("tree"), F.col("signature"), depth)
        else:
            # Members agree on all labels of the tree.  Each tree deals them to other small parts,
            # which connect most of them; the rest meet by their rarest shingles.
            open_rows = rest
            parts = F.ceil(F.greatest(2 * F.col("members") / REGION, 2 * F.col("total") / SHINGLES, F.lit(2)))
            region = F.xxhash64("region", F.pmod(F.xxhash64("class", "tree", F.lit(depth)), parts))
        open_rows = open_rows.select("class", "component", "load", "tree", region.alias("region"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out, crowd


def _rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(class, load, region) for so many of each set's rarest shingles that similar sets share one.

    Sets at the wanted similarity have at least ``percent`` of either set in common, so under any
    one order of all shingles their first ones meet.  Shingles are ordered by counts in a hashed
    table; collisions there change the order, not the result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PLACES, np.int64)
        for batch in batches:
            for text in values(batch["text"]):
                np.add.at(total, shingle_set(text, width) % _PLACES, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n"])

    table = texts.select("text").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_PLACES, np.int64)
    counts[table["at"].to_numpy()] = table["n"].to_numpy()
    counts = np.minimum(counts, 2**31 - 1).astype(np.int32)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in values(batch["text"]):
                shingles = shingle_set(text, width)
                enough = len(shingles) + percent * -len(shingles) // 100 + 1
                found.append(shingles[np.lexsort((shingles, counts[shingles % _PLACES]))[:enough]])
            sizes = [len(f) for f in found[1:]]
            owners = [pa.array(np.repeat(batch[c].to_numpy(), sizes)) for c in ("class", "load")]
            yield pa.RecordBatch.from_arrays([*owners, pa.array(np.concatenate(found).view(np.int64))], ["class", "load", "region"])

    return texts.select("class", "load", "text").mapInArrow(rarest, "class long, load long, region long")


def _meetings(crowds: DataFrame, labels: DataFrame) -> DataFrame:
    """(class, region): parts in which each unit's members meet those outside its largest component.

    ``crowds``: unit, class, load and met (whether others have to meet this member); ``labels``: id
    and component, for linked classes.  Units that are one component need no meeting.
    """
    rows = crowds.join(labels.select(F.col("id").alias("class"), "component"), "class", "left")
    rows = rows.withColumn("component", F.coalesce("component", "class"))
    sizes = rows.groupBy("unit", "component").agg(F.sum("load").alias("total"), F.sum(F.when(F.col("met"), F.col("load"))).alias("met_total"))
    units = sizes.groupBy("unit").agg(
        F.max_by("component", F.struct("total", "component")).alias("largest"),
        (F.sum("total") - F.max("total")).alias("outside"),
        F.sum("met_total").alias("inside"),
    )
    half = SHINGLES // 2
    parts = [F.greatest(F.ceil(F.col(c) / half), F.lit(1)).cast("long").alias(f"{c}_parts") for c in ("outside", "inside")]
    units = materialize(units.where("outside > 0 AND inside > 0").select("unit", "largest", *parts))
    rows = rows.join(units, "unit")

    def dealt(side: str, other: str) -> list[Column]:
        own = F.pmod(F.xxhash64("class", F.lit(side)), F.col(f"{side}_parts")).alias(side)
        return ["unit", "class", own, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other)]

    outside = rows.where(F.col("component") != F.col("largest")).select(*dealt("outside", "inside"))
    both = outside.unionByName(rows.where("met").select(*dealt("inside", "outside")))
    return both.select("class", F.xxhash64("unit", "outside", "inside").alias("region")).distinct()


def _likely_links(regions: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes of a region whose signatures allow the wanted similarity."""
    wanted = percent / 100
    least = (wanted - 4 * np.sqrt(wanted * (1 - wanted) / _HASHES)) * _HASHES

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region"):
            region, node = table["region"].to_numpy(), table["class"].to_numpy()
            data = b"".join(table["signature"].to_pylist())
            signature = np.frombuffer(data, "<u4").reshape(-1, _HASHES).astype(np.uint16)
            label = np.arange(len(node))
            for gap in range(1, len(node)):
                same = region[gap:] == region[:-gap]
                if not same.any():
                    break
                i = np.flatnonzero(same & (label[gap:] != label[:-gap]))
                for start in range(0, len(i), 8192):
                    a = i[start : start + 8192]
                    close = a[(signature[a] == signature[a + gap]).sum(1) >= least]
                    for x, y in zip(close.tolist(), (close + gap).tolist(), strict=True):
                        if label[x] != label[y]:
                            low, high = sorted((label[x], label[y]))
                            span = slice(low, y + 1)  # labels are first members, which lie in the region
                            label[span][label[span] == high] = low
            moved = np.flatnonzero(label != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["src", "dst"])

    rows = regions.join(classes.select("class", "signature"), "class")
    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(linked, "src long, dst long")


def _crowd_clusters(texts: DataFrame, crowd: DataFrame, classes: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """``links`` and those that their rarest shingles add between classes of crowded regions."""
    labels = component_labels(links)
    joined = crowd.join(labels.withColumnRenamed("id", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    # Regions that are one component already have nothing to add.
    split = joined.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = materialize(crowd.join(split.select("region"), "region").select("class").distinct())
    if members.isEmpty():
        return links
    members = members.join(classes.select("class", F.col("load").cast("long")), "class")
    # The load goes with the shingles, which are many a member.
    shared = materialize(_rare_shingles(texts.join(members, "class"), width, percent))
    sizes = shared.groupBy("region")
    sizes = sizes.agg(F.count("*").alias("members"), F.sum("load").alias("total"), F.sum(F.xxhash64("class").cast("decimal(20)")).alias("who"))
    # Shingles with the same owners bring them together once.
    sizes = sizes.where("members > 1").groupBy("members", "total", "who").agg(F.min("region").alias("region"))
    crowds = shared.join(sizes.select("region"), "region")
    crowds = materialize(crowds.select(F.col("region").alias("unit"), "class", "load", F.lit(True).alias("met")))
    meetings = materialize(_meetings(crowds, labels))
    discard(shared)
    discard(crowds)
    return links.unionByName(_likely_links(meetings, classes, percent))


def confirmed_labels(sets: list[np.ndarray], percent: int, links: np.ndarray | None = None) -> np.ndarray:
    """Connected components under exact similarity: for each set the first member of its component.

    ``links``, if given, counts the links seen at each set.
    """
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])

    def join(i: int, j: int) -> None:
        low, high = sorted((label[i], label[j]))
        label[label == high] = low

    for i in range(1, len(sets)):
        common = len(np.intersect1d(sets[i - 1], sets[i], assume_unique=True))
        if 100 * common >= percent * (sizes[i - 1] + sizes[i] - common):
            join(i - 1, i)
    # Any further link has an end outside the largest component: compare those sets with all.
    outside = np.flatnonzero(label != np.bincount(label).argmax())
    if len(outside):
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        for i in outside.tolist():
            low, high = np.searchsorted(shingles, sets[i], "left"), np.searchsorted(shingles, sets[i], "right")
            width = high - low
            places = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
            common = np.bincount(owner[places], minlength=len(sets))
            similar = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
            if links is not None:
                links[similar] += 1
            for j in similar.tolist():
                if label[i] != label[j]:
                    join(i, j)
    return label


def _confirmed_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links within each unit; ``members``: unit and class, ``texts``: class and text.

    Returns src, dst and how many links were seen at src.
    """

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit = table["unit"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            src: list[int] = []
            dst: list[int] = []
            seen: list[int] = []
            for start, end in zip(starts, [*starts[1:], len(unit)], strict=True):
                part = table.slice(start, end - start)
                texts = dict(zip(part["class"].to_pylist(), part["text"].to_pylist(), strict=True))
                nodes = list(texts)
                links = np.zeros(len(nodes), np.int64)
                label = confirmed_labels([shingle_set(t, width) for t in texts.values()], percent, links)
                src += nodes
                dst += [nodes[k] for k in label]
                seen += links.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (src, dst, seen)], ["src", "dst", "links"])

    rows = members.select("unit", "class").join(texts, "class")
    return rows.repartition("unit").sortWithinPartitions("unit", "class").mapInArrow(confirmed, "src long, dst long, links long")


def _texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(class, text) of the members, whose key and place name a row of ``docs``.

    Marks in a table of fixed size keep most other texts from moving at all.
    """
    marked_at = members.select(F.pmod("place", F.lit(_MARKS)).alias("mark"))
    words = marked_at.selectExpr("shiftright(mark, 3) AS word", "shiftleft(1, int(mark % 8)) AS bits")
    table = words.groupBy("word").agg(F.bit_or("bits").cast("short").alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 8, np.uint8)
    marks[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            at = batch["place"].to_numpy() % _MARKS
            yield batch.filter(pa.array(bits[at >> 3] >> (at & 7) & 1 == 1))

    texts = docs.select(_key(F.col("doc_id")).alias("key"), F.xxhash64("text").alias("place"), F.col("text").cast("binary").alias("text"))
    texts = texts.mapInArrow(marked, "key long, place long, text binary")
    # Rows that repeat an id and text are one text.
    return texts.join(members, ["key", "place"]).select("class", "text").dropDuplicates(["class"])


def _whole_links(texts: DataFrame, large: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """Complete the exact links of clusters that no task can hold.

    ``large``: unit, class and load.  A group around one text is joined by meeting that
    text, so those outside meet the best linked member of each component before they meet all.
    """
    for everyone in (False, True):
        labels = component_labels(links)
        met = large.select("unit", "class", "load", F.lit(True).alias("met"))
        if not everyone:
            degree = links.groupBy(F.col("src").alias("class")).agg(F.sum("links").alias("links"))
            best = degree.join(labels.withColumnRenamed("id", "class"), "class").groupBy("component")
            best = best.agg(F.max_by("class", F.struct("links", "class")).alias("class")).select("class", F.lit(True).alias("best"))
            met = large.join(best, "class", "left").select("unit", "class", "load", F.coalesce("best", F.lit(False)).alias("met"))
        meetings = materialize(_meetings(met, labels))
        if meetings.isEmpty():
            continue
        members = meetings.withColumnRenamed("region", "unit")
        links = materialize(links.unionByName(_confirmed_links(texts, members, width, percent)))
    return links


def _key(doc_id: Column) -> Column:
    """An order over ids that has a place for null."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs``: doc_id (integer) and text.  Two texts are linked where 100 times the size of their
    sets' intersection is at least ``percent`` times the size of the union.  Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    the row has that id).

    Texts without words are linked with nothing.  A row without an id can be linked, but is always
    kept, as nothing could name it.  Rows that repeat an id are each judged by their own text.
    """
    return _judged(docs, width, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Regions of the forest, those that were crowded, and the likely links within them."""
    alone = classes.withColumn("component", F.col("class"))
    regions, crowd = _regions(alone, percent, 0, FIRST_TREES - 1)
    regions = materialize(regions)
    likely = materialize(_likely_links(regions, classes, percent))
    known = component_labels(likely).withColumnRenamed("id", "class")
    joined = classes.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    more, more_crowd = _regions(joined, percent, FIRST_TREES, TREES - 1)
    more = materialize(more)
    likely = materialize(likely.unionByName(_likely_links(more, classes, percent)))
    if crowd is None or more_crowd is None:
        crowd = crowd or more_crowd
    else:
        crowd = crowd.unionByName(more_crowd)
    return materialize(regions.unionByName(more)), crowd, likely


def _judged(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicates`` with the hash of each text and of the text that stands for its group."""
    signed = materialize(_signed(docs, width))
    classes = (
        signed.where(F.col("class").isNotNull())
        .withColumn("key", _key(F.col("doc_id")))
        .groupBy("class")
        .agg(
            F.min("key").alias("key"),
            F.min_by("place", "key").alias("place"),
            F.first("signature").alias("signature"),
            F.greatest(F.first("n_shingles"), F.lit(SHINGLES // REGION)).alias("load"),
        )
    )
    classes = materialize(classes)
    regions, crowd, likely = _candidates(classes, percent)
    suspects = likely.select(F.explode(F.array("src", "dst")).alias("class"))
    if crowd is not None:
        suspects = suspects.unionByName(crowd.select("class"))
    suspects = materialize(classes.select("class", "key", "place").join(suspects.distinct(), "class", "left_semi"))
    texts = materialize(_texts(docs, suspects))
    discard(suspects)
    if crowd is not None:
        likely = materialize(_crowd_clusters(texts, crowd, classes, likely, width, percent))
    clusters = component_labels(likely)
    clusters = materialize(clusters.withColumnRenamed("id", "class"))
    found = clusters.join(classes.select("class", "load"), "class")
    sizes = found.groupBy("component").agg(F.count("*").alias("members"), F.sum("load").alias("total"))
    fits = (F.col("members") <= REGION) & ((F.col("total") <= SHINGLES) | (F.col("members") == 2))
    found = found.join(sizes.select("component", fits.alias("fits")), "component")
    small = found.where("fits").select(F.col("component").alias("unit"), "class")
    large = found.where("NOT fits").join(regions, "class").select(F.col("region").alias("unit"), "class")
    links = materialize(_confirmed_links(texts, small.unionByName(large), width, percent))
    whole = materialize(found.where("NOT fits").select(F.col("component").alias("unit"), "class", "load"))
    if not whole.isEmpty():
        links = _whole_links(texts, whole, links, width, percent)
    labels = component_labels(links).select(F.col("id").alias("class"), "component")
    for stored in (texts, clusters, whole, regions, likely):
        discard(stored)

    rows = signed.select("doc_id", "place", "n_shingles", "class").join(labels, "class", "left")
    rows = rows.withColumn("component", F.coalesce("component", "class"))
    first = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("first"), F.min_by("place", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first_place"))
    # Stored, so that the join deals a component's rows to several tasks where they are many.
    rows = rows.join(materialize(first), "component", "left")
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return rows.select("doc_id", "place", "first_place", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest doc_id.

    Rows that repeat an id are judged by their own text: of those in one group one stays, and
    a text of its own stays whatever happens to others under its id.  All columns are kept.
    Texts without words are no duplicates of each other and all stay.
    """
    judged = _judged(docs, width, percent)
    other = F.col("doc_id").isNotNull() & (F.col("place") != F.col("first_place"))
    dropped = judged.where(~F.col("kept") | other).select(F.col("doc_id").alias("__id"), F.col("place").alias("__place")).distinct()
    rest = docs.join(dropped, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__place")), "left_anti")
    return rest.dropDuplicates(["doc_id", "text"])
