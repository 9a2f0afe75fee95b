"""Self-join of documents on the Jaccard similarity of their word n-grams.

Two documents are linked when their sets of distinct ``words``-word shingles
overlap by ``percent`` per cent of their union or more.

1. Documents that can be linked are brought together.  Two linked sets differ
   in few shingles, so when both are cut into more parts (by shingle hash)
   than that, some part is the same in both.  Every document gives one
   signature per part; documents that share one form a block.  The few shingles of a
   short text could all lie in parts that differ, so short texts give pairs of
   their first shingles in hash order instead, of which linked ones share a pair.
2. Inside a block, sets are ordered by how common their shingles are and kept
   in a prefix tree.  One walk over the tree serves all documents of the block
   at once: it carries the overlap of each with the path so far, so equal
   beginnings are counted once, and leaves a subtree when what remains of its
   sets can't lift any document to the overlap it needs.
3. Linked documents are merged into classes named after their smallest id.

Chains of passages that many documents share can tie unlike documents into one
large block.  A block too large for one task is therefore formed anew by whole
shingles: linked sets share one among the rarest of each.  If it is still too
large, it is cut into chunks, and each pair of chunks is a task.  Copies with
the same set are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.phrases import _Filter
from tradelens.llm.words import mix, shingle_sets, text_slices
from tradelens.llm.work import connected, saved

SPARE_PARTS = 12
# Sets of up to so many shingles are brought together by pairs of shingles.
SHORT = 24
CLASS_GROWTH = 1.5
CHUNK_SHINGLES = 250_000
_U = np.uint64


def _size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each size class, and its number of parts.

    With sizes a <= b, linked sets differ in at most a * (1 - t) / t shingles.
    """
    floors = [1]
    while floors[-1] <= largest:
        floors.append(max(floors[-1] + 1, int(floors[-1] * max(CLASS_GROWTH, 101 / percent))))
    floors = np.array(floors + [floors[-1] * 2], dtype=np.int64)
    return floors[:-1], (floors[1:] * (100 - percent)) // percent + SPARE_PARTS


def _pair_signatures(sets: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs among the first shingles of each short set, and their rows.

    A set of n shingles shares at least percent * n of them with any other that it is
    linked to, so all but a few lie among both sets' first ones: two at least.
    """
    n = np.diff(ends)
    shared = -(-n * percent // 100)
    first = np.where((n > 0) & (shared <= SHORT), np.minimum(n - shared + 2, n), 0)
    single = np.flatnonzero(first == 1)
    found, rows = [mix(sets[ends[single]])], [single]
    for j in range(1, int(first.max(initial=0))):
        row = np.flatnonzero(first > j)
        for i in range(j):
            found.append(mix(sets[ends[row] + i] * _U(0xD6E8FEB86659FD93) + sets[ends[row] + j]))
            rows.append(row)
    return np.concatenate(found), np.concatenate(rows)


def _signatures(sets: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One hash per part and document, the row of each, and for every row how
    many of its hashes a linked document must have as well."""
    n = np.diff(ends)
    floors, parts = _size_classes(percent, int(n.max(initial=1)))
    own = np.searchsorted(floors, n, side="right") - 1
    lower = np.searchsorted(floors, np.maximum(-(-n * percent // 100), 1), side="right") - 1
    found, needed = [_pair_signatures(sets, ends, percent)], np.full(len(n), np.iinfo(np.int64).max)
    for level, rows in ((own, n > SHORT), (lower, (n > SHORT) & (lower != own))):
        member = np.repeat(rows, n)
        row, s = np.repeat(np.arange(len(n)), n)[member], sets[member]
        if not len(s):
            continue
        part = ((s >> _U(32)) * parts[level[row]].astype(_U)) >> _U(32)
        cut = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (row[1:] != row[:-1])))
        total = np.add.reduceat(mix(s), cut)
        found.append((mix(total + mix(part[cut] * _U(1009) + level[row[cut]].astype(_U))), row[cut]))
        untouched = np.bincount(row[cut], minlength=len(n)) - n * (100 - percent) // percent
        needed[rows] = np.minimum(needed, np.maximum(untouched, 1))[rows]
    needed[found[0][1]] = 1
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]), needed


def _by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows in order of their keys: keys, ids, where each key begins, the
    smallest id of each key, and each key's number of rows."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    cut = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    low = np.minimum.reduceat(ids, cut) if len(keys) else ids
    return keys, ids, cut, low, np.diff(np.append(cut, len(keys)))


def _counted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    cut = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else order
    return a[cut], b[cut], np.diff(np.append(cut, len(a)))


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                sets, ends = shingle_sets(data, bounds, words)
                sums = np.append(np.zeros(1, _U), np.cumsum(mix(sets)))
                twice = np.append(np.zeros(1, _U), np.cumsum(mix(sets ^ _U(0x5851F42D4C957F2D))))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(ends) - 1), pa.array(np.diff(ends)),
                    *[pa.array((x[ends[1:]] - x[ends[:-1]]).view(np.int64)) for x in (sums, twice)]],
                    names=["id", "n_shingles", "print_a", "print_b"])
    return run


def _part_keys(words: int, percent: int):
    """Rows (key, id, to, n).  Without ``to``: the smallest id that has this
    signature in a slice of documents, and n > 0 if others of the slice have it
    too.  With ``to``: id shares n signatures with that document, or with
    n < 0, needs that many.  However many documents share a signature, each
    slice sends it on once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                ids = batch.column(0).slice(row, len(bounds) - 1).to_numpy(zero_copy_only=False)
                sig, at, needed = _signatures(*shingle_sets(data, bounds, words), percent)
                sig, who, cut, low, count = _by_key(sig, ids[at])
                each = np.repeat(low, count)
                a, b, n = _counted(who[who != each], each[who != each])
                some = np.unique(at)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([sig[cut], mix(a.astype(_U)), mix(ids[some].astype(_U))]).view(np.int64)),
                    pa.array(np.concatenate([low, a, ids[some]])),
                    pa.array(np.concatenate([low, b, ids[some]]),
                             mask=np.arange(len(low) + len(a) + len(some)) < len(low)),
                    pa.array(np.concatenate([count - 1, n, -needed[some]]))], names=["key", "id", "to", "n"])
    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, ids, more = [], [], []
    for batch in batches:
        key, a, b, n = batch.columns
        link, rest = b.is_valid(), b.is_null()
        yield pa.RecordBatch.from_arrays([x.filter(link) for x in (a, b, n)], names=["a", "b", "n"])
        for column, kept in ((key, keys), (a, ids), (n, more)):
            kept.append(column.filter(rest).to_numpy(zero_copy_only=False))
    if keys:
        keys, ids, more = map(np.concatenate, (keys, ids, more))
        many = np.unique(keys[more > 0])
        keys, ids, cut, low, count = _by_key(keys, ids)
        shared = np.repeat((count > 1) | np.isin(keys[cut], many), count)
        a, b, n = _counted(ids[shared], np.repeat(low, count)[shared])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], names=["a", "b", "n"])


def _can_link(stored: list[np.ndarray], probes: list[np.ndarray], percent: int,
              same: bool) -> tuple[list[int], list[int]]:
    """Sets that share enough shingles with the other side as a whole."""
    sides = [list(range(len(stored))), list(range(len(probes)))]
    while sides[0] and sides[1]:
        both = []
        for sets, side in zip((stored, probes), sides):
            both.append(np.unique(np.concatenate([sets[i] for i in side]), return_counts=True))
        other = [both[1][0], both[0][0]]
        if same:
            other = [both[0][0][both[0][1] > 1]] * 2
        left = [[i for i in side if 100 * np.isin(sets[i], known, assume_unique=True).sum()
                 >= percent * len(sets[i])] if len(known) else []
                for sets, side, known in zip((stored, probes), sides, other)]
        if left == sides:
            break
        sides = left
    return sides[0], sides[1]


def tree_overlaps(stored: list[np.ndarray], probes: list[np.ndarray], percent: int,
                  cells: int = 32_000_000) -> Iterator[tuple[int, np.ndarray]]:
    """For each stored set that has any, its index and those of the probes that
    overlap it by ``percent`` per cent of the union or more."""
    both = np.concatenate([*stored, *probes])
    tokens, inverse, df = np.unique(both, return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), dtype=np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(tokens))
    ranks = np.split(rank[inverse], np.cumsum([len(x) for x in [*stored, *probes]])[:-1])
    paths, probe_ranks = [np.sort(x) for x in ranks[:len(stored)]], ranks[len(stored):]
    # A shingle that no probe has only counts in its set's size.
    known = np.zeros(len(tokens), dtype=bool)
    known[np.concatenate(probe_ranks)] = True
    sizes = np.array([len(x) for x in paths])
    column = np.cumsum(known) - 1
    paths = [column[x[known[x]]] for x in paths]
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], sizes[order]
    lengths = np.array([len(x) for x in paths])
    width = max(1, cells // max(1, int(known.sum())))
    for start in range(0, len(probes), width):
        group = probe_ranks[start:start + width]
        has = np.zeros((int(known.sum()), len(group)), dtype=np.uint8)
        for j, x in enumerate(group):
            has[column[x], j] = 1
        probe_sizes = np.array([len(x) for x in group])
        nodes = [(0, len(paths), 0, np.zeros(len(group), dtype=np.int64))]
        while nodes:
            lo, hi, depth, overlap = nodes.pop()
            first, last = paths[lo], paths[hi - 1]
            shared = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
            end = depth + int(differ[0]) if len(differ) else shared
            if end > depth:
                overlap = overlap + has[first[depth:end]].sum(axis=0, dtype=np.int64)
            # 100 * o >= percent * (a + b - o), with the least a below this node.
            needed = percent * (probe_sizes + sizes[lo:hi].min())
            if not np.any((100 + percent) * (overlap + lengths[lo:hi].max() - end) >= needed):
                continue
            while lo < hi and lengths[lo] == end:
                found = np.flatnonzero(((100 + percent) * overlap >= percent * (probe_sizes + sizes[lo]))
                                       & (overlap > 0))
                if len(found):
                    yield order[lo], found + start
                lo += 1
            while lo < hi:
                token, upto = paths[lo][end], lo + 1
                step = 1
                while upto < hi and paths[min(upto + step, hi) - 1][end] == token:
                    upto, step = min(upto + step, hi), step * 2
                while upto < hi and paths[upto][end] == token:
                    upto += 1
                nodes.append((lo, upto, end, overlap))
                lo = upto


def _join_cell(percent: int):
    def run(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        """Links of one block, or between two chunks of a large one: for each
        document the copies it is linked to, and the smallest id that links of
        this task lead to."""
        _, left, right = key
        if cell["id"].duplicated().any():
            cell = cell.drop_duplicates(["id", "shingles"])
        ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
        sets = [np.frombuffer(x, dtype=_U) for x in cell["shingles"]]
        a = np.flatnonzero(cell["chunk"] == left)
        b = np.flatnonzero(cell["chunk"] == right)
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        keep_a, keep_b = _can_link([sets[i] for i in a], [sets[i] for i in b], percent, left == right)
        a, b = a[keep_a], b[keep_b]
        if len(a) and len(b):
            for i, found in tree_overlaps([sets[i] for i in a], [sets[i] for i in b], percent):
                i, found = a[i], b[found]
                found = found[ids[found] != ids[i]]
                links[i] += copies[found].sum()
                joined = np.unique(group[np.append(found, i)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
                if left != right:
                    links[found] += copies[i]
        low = pd.Series(ids).groupby(group).transform("min").to_numpy()
        return pd.DataFrame({"id": ids, "low": low, "links": links})[links > 0]
    return run


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                sets, ends = shingle_sets(data, bounds, words)
                rest = batch.slice(row, len(ends) - 1).drop_columns(["text"])
                yield rest.append_column("shingles", pa.array(
                    [sets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
    return run


def _shingle_counts(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(1)):
                found, n = np.unique(shingle_sets(data, bounds, words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "df"])
    return run


def _shared_shingles(words: int, percent: int, shared: _Filter):
    """Rows (id, print, n, hash): the shingles in ``shared`` of each set of n
    that has enough of them to be linked.  ``print`` tells sets of one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                sets, ends = shingle_sets(data, bounds, words)
                n = np.diff(ends)
                sums = np.append(np.zeros(1, _U), np.cumsum(mix(sets)))
                own, keep = np.repeat(np.arange(len(n)), n), shared.has(sets)
                keep &= (np.bincount(own[keep], minlength=len(n)) >= -(-n * percent // 100))[own]
                own = own[keep]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)).take(pa.array(own)),
                     pa.array((sums[ends[1:]] - sums[ends[:-1]])[own].view(np.int64)), pa.array(n[own]),
                     pa.array(sets[keep].view(np.int64))], names=["id", "print", "n", "hash"])
    return run


def _blocks_by_rarest(text: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, block) for the documents (id, text) that may be linked to another.

    With all sets in one order of shingles, rarest first, two linked sets share
    one before either has only as many left as a link needs.  Shingles of a
    single set come first and can't be shared, so most sets are out at once.
    """
    counts = saved(text.mapInArrow(_shingle_counts(words), "hash long, df long")
                   .groupBy("hash").agg(F.sum("df").alias("df")).where("df > 1"), "shared-shingles")
    shared = _Filter(counts, counts.count())
    rarest = (text.mapInArrow(_shared_shingles(words, percent, shared), "id long, print long, n long, hash long")
              .join(counts, "hash").groupBy("id", "print", "n")
              .agg(F.array_sort(F.collect_set(F.struct("df", "hash"))).alias("found"))
              .withColumn("first", F.size("found") + 1 - F.ceil(F.col("n") * percent / 100).cast("int"))
              .where("first > 0").select("id", F.explode(F.slice("found", 1, F.col("first"))["hash"]).alias("hash")))
    rarest = saved(rarest, "rarest-shingles")
    lowest = rarest.groupBy("hash").agg(F.min("id").alias("low"))
    classes = connected(rarest.join(lowest, "hash").select(F.col("id").alias("a"), F.col("low").alias("b")))
    ids = rarest.select("id").distinct()
    return ids.join(classes, ids["id"] == classes["node"], "left").select(
        "id", F.coalesce("component", "id").alias("block"))


def _in_chunks(members: DataFrame) -> DataFrame:
    """Members of blocks of two or more, dealt to as many chunks as the block's size asks for."""
    sizes = (members.groupBy("block").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
             .where("n > 1").select("block", F.ceil(F.col("total") / CHUNK_SHINGLES).alias("chunks")))
    return members.join(sizes, "block").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))


def ngram_jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 4, percent: int = 85) -> DataFrame:
    """Class of near-duplicate documents for every row of ``docs``.

    Returns (id, n_shingles, component_id, n_links): the size of the row's
    shingle set, the smallest id reachable over links (its own included), and
    how many other documents it is linked to.  A null text or one without
    words has no shingles and no links.  Rows with the same id are one
    document for ``component_id``; a row with a null id is returned with a
    null ``component_id`` and joins nothing.  Ids are whole numbers.
    """
    text = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(text.mapInArrow(_describe(words), "id long, n_shingles long, print_a long, print_b long"),
                 "shingle-counts")
    text = text.where("id is not null")
    prints = ["n_shingles", "print_a", "print_b"]
    same = (rows.where("id is not null and n_shingles > 0").groupBy(*prints)
            .agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("copies")))
    same = saved(same, "same-sets")
    near = saved(text.mapInArrow(_part_keys(words, percent), "key long, id long, to long, n long")
                 .repartition("key").mapInArrow(_shared_keys, "a long, b long, n long")
                 .groupBy("a", "b").agg(F.sum(F.greatest("n", F.lit(0))).alias("n"),
                                        F.max(F.when(F.col("n") < 0, F.col("n"))).alias("need")), "shared-parts")
    # A repeated id needs the signatures of one of its rows only.
    likely = saved(near.groupBy("a").agg((F.sum("n") + F.max("need")).alias("spare")).where("spare >= 0").select("a"),
                   "likely")
    blocks = connected(near.join(likely, "a"))
    blocks = likely.join(blocks, likely["a"] == blocks["node"], "left").select(
        F.col("a").alias("id"), F.coalesce("component", "a").alias("block"))
    # Of documents with the same set, the first stands for all.
    members = (same.select(F.col("first_id").alias("id"), "copies", "n_shingles")
               .groupBy("id").agg(F.max("copies").alias("copies"), F.max("n_shingles").alias("n_shingles"))
               .join(blocks, "id"))
    members = saved(_in_chunks(members), "block-members")
    large = members.where("chunks > 1").select("id", "copies", "n_shingles")
    if not large.isEmpty():
        blocks = _blocks_by_rarest(text.join(large, "id").select("id", "text"), words, percent)
        members = saved(members.where("chunks = 1").unionByName(_in_chunks(large.join(blocks, "id"))), "block-members")
    others = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    cells = (text.join(members, "id").select("id", "block", "copies", "chunk", "chunks", "text")
             .mapInArrow(_shingles(words), "id long, block long, copies long, chunk long, chunks long, shingles binary")
             .withColumn("other", F.explode(others))
             .withColumns({"left": F.least("chunk", "other"), "right": F.greatest("chunk", "other")}))
    found = saved(cells.groupBy("block", "left", "right")
                  .applyInPandas(_join_cell(percent), "id long, low long, links long"), "near-links")
    classes = connected(found.select(F.col("id").alias("a"), F.col("low").alias("b"))
                        .union(rows.where("id is not null and n_shingles > 0").join(same, prints)
                               .select("id", "first_id")))
    links = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    counts = (same.join(links, same["first_id"] == links["rep"], "left")
              .select(*prints, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.join(counts, prints, "left").join(classes, rows["id"] == classes["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_first_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each class only the row with the
    smallest id stays.  Of several rows with that id it is the first by their
    JSON text.  Documents without words, and rows without an id, stay.

    Which rows go is worked out from ids alone; the texts are joined with that list once.
    """
    classes = ngram_jaccard_join(docs, id_col, text_col, words, percent).where(F.col("n_shingles") > 0)
    listed = classes.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        (F.min("component_id") < F.first(id_col)).alias("_later"), F.count("*").alias("_rows"))
    listed = saved(listed.where("_later or _rows > 1"), "repeated-ids")
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = docs.join(listed, has_words & (F.col(id_col) == F.col("_id")), "left_anti")
    again = listed.where("not _later")
    if again.isEmpty():
        return kept
    repeated = docs.where(has_words).join(again, F.col(id_col) == F.col("_id"), "left_semi")
    row = F.struct(*docs.columns)
    return kept.unionByName(repeated.groupBy(id_col).agg(F.min_by(row, F.to_json(row)).alias("_row")).select("_row.*"))
