"""Rating sums over the common raters of business pairs, without a table of co-ratings.

Users with long histories make the co-ratings of all pairs far larger than the
ratings. So they are never written: businesses are dealt out to blocks, and one task
works on a block with the rating lists of all users who rated one of its businesses.
A list is stored once, in the shared folder. Only its place goes to the blocks that need
it, so what is shuffled grows with the ratings, not with their pairs. A pair belongs to its
business with fewer raters, so no block needs all raters of a very popular business.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.shared_files import map_file, write_file
from ratingflow.session import fresh_state_path, store

# The functions that run in tasks travel with their code, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 200_000    # ratings of a block's own businesses, about
STEP_CELLS = 2_000_000   # list entries that a task looks at in one step
SUMS = {"n_common": "long", "sx": "double", "sy": "double", "sxx": "double", "syy": "double",
        "sxy": "double", "sad": "double", "constant": "boolean"}
CELL = np.dtype([("business", "i4"), ("rating", "f8")])  # in a stored list
START_BITS = 36  # of a list's place: the file's number, then the first rating in it


@dataclass(frozen=True)
class NumberedMatrix:
    """The utility matrix with businesses as numbers from 0, which order like their ids."""

    businesses: DataFrame   # business_id, number, mean_rating, n_raters, constant
    users: DataFrame        # user_id, list (the place of the user's ratings), n_cells
    folder: str             # of the lists
    fact_files: list[str]   # the table of businesses for tasks that look many of them up
    n_businesses: int
    n_blocks: int

    def number(self, df: DataFrame, column: str = "business_id") -> DataFrame:
        """``df`` with the ids in ``column`` as numbers; rows of unrated businesses drop out."""
        names = self.businesses.select(F.col("business_id").alias(column), "number")
        return df.join(names, column).withColumn(column, F.col("number")).drop("number")

    def name(self, df: DataFrame, *columns: str) -> DataFrame:
        """``df`` with the numbers in ``columns`` as ids again."""
        order = df.columns
        for column in columns:
            names = self.businesses.select(F.col("number").alias(column), F.col("business_id").alias("_name"))
            df = df.join(names, column).withColumn(column, F.col("_name")).drop("_name")
        return df.select(*order)

    def requests(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (user_id, business_id and others) of known users and businesses, with the place of the user's list.

        Businesses become numbers with their ``n_raters``. The table is stored, as several steps read it.
        """
        return store(pairs.join(self.businesses.select("business_id", "number", "n_raters"), "business_id").withColumn(
            "business_id", F.col("number")).drop("number").join(self.users, "user_id"), "requests")


def number_businesses(matrix: DataFrame, means: DataFrame, degrees: DataFrame,
                      block_cells: int | None = None) -> NumberedMatrix:
    """Number the rated businesses in the order of their ids, and store each user's ratings with these numbers.

    The businesses of one block have about ``block_cells`` ratings.
    """
    spark = matrix.sparkSession
    folder = fresh_state_path(spark, "rating_lists")
    stored = store(means.select("business_id", "mean_rating").join(degrees, "business_id")
                   .repartitionByRange("business_id").sortWithinPartitions("business_id")
                   .withColumn("_row", F.monotonically_increasing_id()), "businesses")
    part = F.shiftright("_row", 33)
    sizes = sorted(stored.groupBy(part.alias("part")).count().collect())
    n_businesses = sum(n for _, n in sizes)
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    first = F.create_map(*(F.lit(x).cast("long") for (p, _), n in zip(sizes, before) for x in (p, n)))[part] if sizes else F.lit(0)
    businesses = stored.withColumn("number", first + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_row")
    files = [r.file for r in businesses.mapInArrow(_write_facts(folder), "file string").collect()]
    lists = store(
        matrix.where(F.col("user_id").isNotNull()).select("user_id", "business_id", "rating")
        .mapInArrow(_look_up(files), "user_id string, business int, rating double")
        .groupBy("user_id").agg(F.collect_list(F.struct("business", "rating")).alias("c"))
        .select("user_id", "c.business", "c.rating")
        .mapInArrow(_write_lists(folder, files), "user_id string, list long, n_cells int"), "users")
    n_cells = lists.agg(F.sum("n_cells")).first()[0] or 0
    return NumberedMatrix(businesses, lists, folder, files, n_businesses,
                          1 + n_cells // (block_cells or BLOCK_CELLS))


class _Facts:
    """What is known about all businesses, by number."""

    def __init__(self, files: list[str]):
        table = pa.concat_tables([pa.ipc.open_stream(pa.py_buffer(map_file(file))).read_all() for file in files]).sort_by("number")
        self.names = table["business_id"].combine_chunks()
        self.means, self.n_raters, self.constant = (table[c].to_numpy() for c in ("mean_rating", "n_raters", "constant"))

    def name(self, numbers: np.ndarray) -> pa.Array:
        return self.names.take(pa.array(numbers))


def _write_facts(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write the businesses to one file for each attempt at a task, and return its address."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema) as out:
                for batch in held:
                    out.write_batch(batch)
            address = f"{folder}/businesses-{TaskContext.get().taskAttemptId()}"
            write_file(address, [memoryview(sink.getvalue())])
            yield pa.record_batch({"file": [address]})

    return write


def _look_up(files: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace business ids by numbers. Cells without a business drop out."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            known = pd.Index(_Facts(files).names.to_pandas()) if known is None else known
            found = known.get_indexer(batch["business_id"].to_pandas()).astype(np.int32)
            found[batch["business_id"].is_null().to_numpy(zero_copy_only=False)] = -1
            cells = pa.record_batch({"user_id": batch["user_id"], "business": found, "rating": batch["rating"]})
            yield cells.filter(pa.array(found >= 0))

    return number


def _write_lists(folder: str, files: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write users' ratings, least popular business first, to one file for each attempt at a task, and return their places."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, known = TaskContext.get().taskAttemptId(), _Facts(files) if files else None
        places, start = [], 0

        def parts() -> Iterator[np.ndarray]:
            nonlocal start
            for batch in batches:
                n = batch["business"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                business, rating = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in CELL.names)
                order = np.lexsort((business, known.n_raters[business], np.repeat(np.arange(len(n)), n)))
                cells = np.empty(len(order), CELL)
                cells["business"], cells["rating"] = business[order], rating[order]
                places.append(pa.record_batch({"user_id": batch["user_id"], "list": (file << START_BITS) + start + np.cumsum(n) - n,
                                               "n_cells": n.astype(np.int32)}))
                start += len(cells)
                if len(cells):
                    yield cells.view(np.uint8)

        write_file(f"{folder}/{file}", parts())
        yield from places

    return write


def _block(number: Column, n_blocks: int) -> Column:
    return F.pmod(number, F.lit(n_blocks)).cast("int")


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (n[0] numbers), then the same for the others."""
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


class _Lists:
    """Some users' rating lists, least popular business first, as flat arrays."""

    def __init__(self, folder: str, places: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.end = np.cumsum(self.lengths)
        self.row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        cells = np.empty(len(self.row), CELL)
        files, start = places >> START_BITS, places & ((1 << START_BITS) - 1)
        for file in np.unique(files):
            mine = np.flatnonzero(files == file)
            stored = map_file(f"{folder}/{file}").view(CELL)
            cells[_ranges((self.end - self.lengths)[mine], self.lengths[mine])] = stored[_ranges(start[mine], self.lengths[mine])]
        self.numbers, self.ratings = (cells[name].copy() for name in CELL.names)

    @staticmethod
    def of(folder: str, *tables: pa.Table) -> tuple[_Lists, list[np.ndarray]]:
        """The lists that the rows of ``tables`` name, each once, and the list of every row."""
        places, lengths = (np.concatenate([t[c].to_numpy() for t in tables]) for c in ("list", "n_cells"))
        places, first, row = np.unique(places, return_index=True, return_inverse=True)
        return _Lists(folder, places, lengths[first]), np.split(row, np.cumsum([len(t) for t in tables])[:-1])

    @staticmethod
    def _steps(start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        total = np.cumsum(end - start)
        for step in np.split(np.arange(len(start)), np.flatnonzero(np.diff(total // STEP_CELLS)) + 1):
            n = (end - start)[step]
            yield np.repeat(step, n), _ranges(start[step], n)

    def later(self, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(cell, later cell of the same list) for all of ``cells``, in steps of bounded size."""
        for i, later in self._steps(cells + 1, self.end[self.row[cells]]):
            yield cells[i], later

    def whole(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index in ``rows``, cell of that list), in steps that split no list."""
        return self._steps((self.end - self.lengths)[rows], self.end[rows])


def _deal(numbered: NumberedMatrix, rows: DataFrame, most_raters: int | None = None) -> DataFrame:
    """``rows`` (list, n_cells and others), once for every block that needs the list.

    These are the blocks of all but the last business, which has no more popular one after it.
    With ``most_raters`` they are those of all businesses with at most so many raters. A row with
    a ``target`` goes to the blocks of all businesses in the list and of the target.
    """
    folder, files, n_blocks = numbered.folder, numbered.fact_files, numbered.n_blocks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = None if most_raters is None else _Facts(files).n_raters <= most_raters
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held, [row] = _Lists.of(folder, table)
            if "target" in batch.schema.names:
                needed = slice(None)
            elif most_raters is None:
                needed = np.arange(len(held.row)) < (held.end - 1)[held.row]
            else:
                needed = few[held.numbers]
            key = np.unique(held.row[needed].astype(np.int64) * n_blocks + held.numbers[needed] % n_blocks)
            first, last = (np.searchsorted(key // n_blocks, row, side) for side in ("left", "right"))
            of, block = np.repeat(np.arange(len(row)), last - first), key[_ranges(first, last - first)] % n_blocks
            if "target" in batch.schema.names:
                more = table["target"].to_numpy() % n_blocks
                key = np.unique(np.concatenate([of * n_blocks + block, np.arange(len(row)) * n_blocks + more]))
                of, block = key // n_blocks, key % n_blocks
            yield from table.take(pa.array(of)).append_column("_block", pa.array(block.astype(np.int32))).combine_chunks().to_batches()

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(deal, f"{columns}, _block int")


def _add_up(slot: np.ndarray, x: np.ndarray, y: np.ndarray, sums: dict[str, np.ndarray]) -> None:
    n = len(sums["n_common"])
    sums["n_common"] += np.bincount(slot, minlength=n)
    for name, value in (("sx", x), ("sy", y), ("sxx", x * x), ("syy", y * y), ("sxy", x * y), ("sad", np.abs(x - y))):
        sums[name] += np.bincount(slot, value, n)
    for name, value in (("x", x), ("y", y)):
        np.minimum.at(sums[f"min_{name}"], slot, value)
        np.maximum.at(sums[f"max_{name}"], slot, value)


def _no_sums(n: int) -> dict[str, np.ndarray]:
    ends = {f"{end}_{s}": np.full(n, v) for end, v in (("min", np.inf), ("max", -np.inf)) for s in "xy"}
    return {k: np.zeros(n, np.int64 if k == "n_common" else float) for k in SUMS if k != "constant"} | ends


def _constant(sums: dict[str, np.ndarray]) -> np.ndarray:
    return (sums["min_x"] == sums["max_x"]) | (sums["min_y"] == sums["max_y"]) | (sums["n_common"] == 0)


def _with_sums(table: pa.Table, sums: dict[str, np.ndarray]) -> pa.Table:
    for name in SUMS:
        table = table.append_column(name, pa.array(_constant(sums) if name == "constant" else sums[name]))
    return table


def _common(held: _Lists, driver: np.ndarray, other: np.ndarray, n_businesses: int) -> Iterator[
        tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For each business in ``driver``: its pairs, and (place among them, its cell, the other's cell) of the common raters."""
    order = np.lexsort((other, driver))
    drivers, first = np.unique(driver[order], return_index=True)
    is_driver = np.zeros(n_businesses, bool)
    is_driver[drivers] = True
    cells = np.flatnonzero(is_driver[held.numbers])
    cells = cells[np.argsort(held.numbers[cells], kind="stable")]
    bounds = (np.searchsorted(held.numbers[cells], drivers, side) for side in ("left", "right"))
    slot_of = np.full(n_businesses, -1)

    def hits(mine: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for cell, later in held.later(mine):
            slot = slot_of[held.numbers[later]]
            hit = np.flatnonzero(slot >= 0)
            if len(hit):
                yield slot[hit], cell[hit], later[hit]

    for wanted, start, end in zip(np.split(order, first[1:]), *bounds):
        slot_of[other[wanted]] = np.arange(len(wanted))
        yield wanted, hits(cells[start:end])
        slot_of[other[wanted]] = -1


def _sums_of_wanted(held: _Lists, driver: np.ndarray, other: np.ndarray, n_businesses: int) -> dict[str, np.ndarray]:
    """The sums of the pairs; x is the rating of ``driver``, y that of ``other``."""
    sums = _no_sums(len(driver))
    for wanted, hits in _common(held, driver, other, n_businesses):
        part = None
        for place, mine, later in hits:
            part = part or _no_sums(len(wanted))
            _add_up(place, held.ratings[mine], held.ratings[later], part)
        if part:
            for name, values in part.items():
                sums[name][wanted] = values
    return sums


def sums_of_pairs(pairs: DataFrame, numbered: NumberedMatrix) -> DataFrame:
    """Every row of ``pairs`` with the sums over the pair's common raters (zeros if there are none).

    ``pairs`` holds distinct pairs of numbers (business_a, business_b). Their mean ratings
    ``mean_a`` and ``mean_b`` are added too. x and y stand for either side.
    """
    folder, n_businesses = numbered.folder, numbered.n_businesses
    side = {s: numbered.businesses.select(F.col("number").alias(f"business_{s}"), F.col("mean_rating").alias(f"mean_{s}"),
                                          F.col("n_raters").alias(f"_n_{s}")) for s in "ab"}
    a_first = F.struct("_n_a", "business_a") < F.struct("_n_b", "business_b")
    sided = pairs.join(side["a"], "business_a").join(side["b"], "business_b").select(
        "business_a", "business_b", "mean_a", "mean_b",
        F.when(a_first, F.col("business_a")).otherwise(F.col("business_b")).alias("_driver"),
        F.when(a_first, F.col("business_b")).otherwise(F.col("business_a")).alias("_other"))
    dealt = sided.withColumn("_block", _block(F.col("_driver"), numbered.n_blocks))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)

    def add(wanted: pa.Table, lists: pa.Table) -> pa.Table:
        held, _ = _Lists.of(folder, lists)
        return _with_sums(wanted, _sums_of_wanted(held, wanted["_driver"].to_numpy(), wanted["_other"].to_numpy(), n_businesses))

    lists = _deal(numbered, numbered.users.select("list", "n_cells"))
    return dealt.groupBy("_block").cogroup(lists.groupBy("_block")).applyInArrow(
        add, f"{columns}, {_SUM_COLUMNS}").drop("_block", "_driver", "_other")


_SUM_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())


def _requested(held: _Lists, target: np.ndarray, row: np.ndarray, known: _Facts, block: int, n_blocks: int) -> tuple[
        np.ndarray, np.ndarray]:
    """(driver, other) of the distinct pairs of a target and a business in its user's list that belong to the block."""
    found, n_businesses = [np.empty(0, np.int64)], len(known.names)
    for i, cell in held.whole(row):
        a, b = target[i], held.numbers[cell].astype(np.int64)
        n_a, n_b = known.n_raters[a], known.n_raters[b]
        a_first = (n_a < n_b) | ((n_a == n_b) & (a < b))
        driver, other = np.where(a_first, a, b), np.where(a_first, b, a)
        found.append(np.unique((driver * n_businesses + other)[(driver % n_blocks == block) & (a != b)]))
    return np.divmod(np.unique(np.concatenate(found)), n_businesses)


def _named_pairs(one: np.ndarray, other: np.ndarray, known: _Facts) -> pa.Table:
    a, b = np.minimum(one, other), np.maximum(one, other)
    return pa.table({"business_a": known.name(a), "business_b": known.name(b), "mean_a": known.means[a], "mean_b": known.means[b]})


def _per_requested_block(numbered: NumberedMatrix, requests: DataFrame, columns: str,
                         work: Callable[[_Lists, np.ndarray, np.ndarray, _Facts, pa.Array], pa.Table]) -> DataFrame:
    """``work`` on the requested pairs of each block: (lists, driver, other, all businesses, users of the lists)."""
    folder, files, n_blocks = numbered.folder, numbered.fact_files, numbered.n_blocks
    asked = requests.select("list", "n_cells", "user_id", F.col("business_id").alias("target"))
    lists = numbered.users.select("list", "n_cells", "user_id")

    def run(key: tuple[pa.Scalar, ...], asked: pa.Table, lists: pa.Table) -> pa.Table:
        held, (of_asked, of_lists) = _Lists.of(folder, asked, lists)
        known, block = _Facts(files), key[0]
        driver, other = _requested(held, asked["target"].to_numpy(), of_asked, known, block.as_py(), n_blocks)
        place = np.zeros(len(held.lengths), np.int64)
        place[np.concatenate([of_asked, of_lists])] = np.arange(len(of_asked) + len(of_lists))
        users = pa.concat_tables([asked.select(["user_id"]), lists.select(["user_id"])])["user_id"].combine_chunks().take(pa.array(place))
        return work(held, driver, other, known, users)

    return _deal(numbered, asked).groupBy("_block").cogroup(_deal(numbered, lists).groupBy("_block")).applyInArrow(run, columns)


def sums_of_requested(numbered: NumberedMatrix, requests: DataFrame) -> DataFrame:
    """``sums_of_pairs`` for every pair of a requested business and another one that its user rated, with ids.

    ``requests`` comes from ``NumberedMatrix.requests``. A block finds its pairs itself, so they are never shuffled.
    """
    n_businesses = numbered.n_businesses

    def add(held: _Lists, driver: np.ndarray, other: np.ndarray, known: _Facts, _: pa.Array) -> pa.Table:
        return _with_sums(_named_pairs(driver, other, known), _sums_of_wanted(held, driver, other, n_businesses))

    return _per_requested_block(numbered, requests, f"business_a string, business_b string, mean_a double, mean_b double, {_SUM_COLUMNS}", add)


def requested_co_ratings(numbered: NumberedMatrix, requests: DataFrame) -> DataFrame:
    """The common raters of the pairs of ``sums_of_requested``, with their ratings of both businesses."""
    n_businesses = numbered.n_businesses

    def find(held: _Lists, driver: np.ndarray, other: np.ndarray, known: _Facts, users: pa.Array) -> pa.Table:
        found = [np.empty((2, 0), np.int64)]
        for _, hits in _common(held, driver, other, n_businesses):
            found += [np.stack([mine, later]) for _, mine, later in hits]
        mine, later = np.concatenate(found, axis=1)
        first = held.numbers[mine] < held.numbers[later]
        a, b = np.where(first, mine, later), np.where(first, later, mine)
        return pa.table({"business_a": known.name(held.numbers[a]), "business_b": known.name(held.numbers[b]),
                         "user_id": users.take(pa.array(held.row[a])), "rating_a": held.ratings[a], "rating_b": held.ratings[b]})

    return _per_requested_block(numbered, requests, "business_a string, business_b string, user_id string, rating_a double, rating_b double", find)


def sums_of_all_pairs(numbered: NumberedMatrix) -> DataFrame:
    """The sums of every pair of businesses (business_a < business_b) with a common rater, with ids and mean ratings.

    x and y stand for either side. Each pair leaves its task once and finished.
    """
    folder, files, n_blocks = numbered.folder, numbered.fact_files, numbered.n_blocks

    def add(key: tuple[pa.Scalar, ...], lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, _ = _Lists.of(folder, pa.Table.from_batches(lists))
        known = _Facts(files)
        slot_of = np.zeros(len(known.names), np.int64)
        own = np.flatnonzero(held.numbers % n_blocks == key[0].as_py())
        own = own[np.argsort(held.numbers[own], kind="stable")]
        for cells in np.split(own, np.flatnonzero(np.diff(held.numbers[own])) + 1):
            others = np.unique(np.concatenate([np.unique(held.numbers[later]) for _, later in held.later(cells)]))
            if not len(others):
                continue
            slot_of[others] = np.arange(len(others))
            sums = _no_sums(len(others))
            for mine, later in held.later(cells):
                _add_up(slot_of[held.numbers[later]], held.ratings[mine], held.ratings[later], sums)
            yield from _with_sums(_named_pairs(held.numbers[cells[0]], others, known), sums).combine_chunks().to_batches()

    return _deal(numbered, numbered.users.select("list", "n_cells")).groupBy("_block").applyInArrow(
        add, f"business_a string, business_b string, mean_a double, mean_b double, {_SUM_COLUMNS}")


def _tier_weights(sums: dict[str, np.ndarray], mean: float, means: np.ndarray, scale: float) -> np.ndarray:
    """``similarity.tier_weight`` on arrays."""
    n, sx, sy, sxx, syy, sxy, sad = (sums[name] for name in SUMS if name != "constant")
    var_x, var_y = n * sxx - sx * sx, n * syy - sy * sy
    flat = _constant(sums) | (var_x <= 0) | (var_y <= 0)
    pearson = np.where(flat, 0.0, (n * sxy - sx * sy) / np.sqrt(np.where(flat, 1.0, var_x * var_y)))
    return np.select([n <= 1, n == 2], [(scale - np.abs(mean - means)) / scale, (2 * scale - sad) / (2 * scale)], pearson)


RANKED = {"neighbor_id": "long", "rating": "double", "weight": "double", "n_common": "long", "rank": "int",
          "weighted_sum": "double", "weight_sum": "double", "last": "boolean"}


def _rank(held: _Lists, target: int, raters: np.ndarray, askers: np.ndarray, known: _Facts, slot_of: np.ndarray,
          k: int | None, exclude_self: bool, scale: float) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """(index in ``askers``, columns of ``RANKED``) of the businesses in the askers' lists, by weight against ``target``."""
    others = np.unique(np.concatenate([np.unique(held.numbers[cell]) for _, cell in held.whole(askers)]))
    slot_of[others] = np.arange(len(others))
    sums = _no_sums(len(others))
    for i, cell in held.whole(held.row[raters]):
        slot = slot_of[held.numbers[cell]]
        hit = np.flatnonzero(slot >= 0)
        _add_up(slot[hit], held.ratings[raters[i[hit]]], held.ratings[cell[hit]], sums)
    weights, n_common, own = _tier_weights(sums, known.means[target], known.means[others], scale), sums["n_common"], others == target
    weights[own] = 0.0 if known.n_raters[target] >= 3 and known.constant[target] else 1.0
    n_common[own] = known.n_raters[target]
    for asker, cell in held.whole(askers):
        slot = slot_of[held.numbers[cell]]
        if exclude_self:
            kept = np.flatnonzero(~own[slot])
            asker, cell, slot = asker[kept], cell[kept], slot[kept]
        if not len(slot):
            continue
        order = np.lexsort((slot, -weights[slot], asker))  # slots order like ids
        rank = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        if k is not None:
            order, rank = order[rank < k], rank[rank < k]
        asker, cell, slot = asker[order], cell[order], slot[order]
        found = {"neighbor_id": others[slot].astype(np.int64), "rating": held.ratings[cell], "weight": weights[slot],
                 "n_common": n_common[slot], "rank": (rank + 1).astype(np.int32)}
        if k is not None:
            row = asker - asker[0]
            for name, value in (("weighted_sum", found["rating"] * found["weight"]), ("weight_sum", np.abs(found["weight"]))):
                running = np.zeros((row[-1] + 1, rank.max() + 1))
                running[row, rank] = value
                found[name] = np.cumsum(running, axis=1)[row, rank]
            found["last"] = np.append(np.diff(asker) != 0, True)
        yield asker, found
    slot_of[others] = -1


def rank_requests(numbered: NumberedMatrix, requests: DataFrame, most_raters: int, k: int | None, exclude_self: bool,
                  scale: float) -> DataFrame:
    """The ``k`` (or all) best neighbours of every row of ``requests`` among the businesses that its user rated.

    ``requests`` comes from ``NumberedMatrix.requests``; its businesses have at most ``most_raters`` raters. With ``k``
    there are also running sums of rating x weight and of |weight|, and whether a neighbour is the last one. A block has
    the lists of its raters and of the users who ask, so neither candidates nor common raters are shuffled.
    """
    folder, files = numbered.folder, numbered.fact_files
    kept = [c for c in requests.columns if c not in ("list", "n_cells", "n_raters")]
    ranked = {name: kind for name, kind in RANKED.items() if k is not None or name not in ("weighted_sum", "weight_sum", "last")}
    columns = ", ".join([f"{c} {requests.schema[c].dataType.simpleString()}" for c in kept] + [f"{n} {kind}" for n, kind in ranked.items()])

    def run(asked: pa.Table, lists: pa.Table) -> pa.Table:
        parts = [pa.table({**{c: asked[c].slice(0, 0) for c in kept},
                           **{n: pa.array([], {"long": "int64", "int": "int32", "boolean": "bool"}.get(t, t)) for n, t in ranked.items()}})]
        if not len(asked):
            return parts[0]
        held, (of_asked, _) = _Lists.of(folder, asked, lists)
        target = asked["business_id"].to_numpy()
        known = _Facts(files)
        slot_of, wanted = np.full(len(known.names), -1), np.zeros(len(known.names), bool)
        wanted[target] = True
        cells = np.flatnonzero(wanted[held.numbers])
        cells = cells[np.argsort(held.numbers[cells], kind="stable")]
        order = np.argsort(target, kind="stable")
        targets, first = np.unique(target[order], return_index=True)
        bounds = (np.searchsorted(held.numbers[cells], targets, side) for side in ("left", "right"))
        for rows, start, end in zip(np.split(order, first[1:]), *bounds):
            for i, found in _rank(held, target[rows[0]], cells[start:end], of_asked[rows], known, slot_of, k, exclude_self, scale):
                parts.append(pa.table({**{c: v for c, v in zip(kept, asked.select(kept).take(pa.array(rows[i])).columns)}, **found}))
        return pa.concat_tables(parts)

    dealt = requests.withColumn("_block", _block(F.col("business_id"), numbered.n_blocks))
    lists = _deal(numbered, numbered.users.select("list", "n_cells"), most_raters)
    return dealt.groupBy("_block").cogroup(lists.groupBy("_block")).applyInArrow(run, columns)


def requested_candidates(numbered: NumberedMatrix, requests: DataFrame) -> DataFrame:
    """(list, business_id, neighbor_id, rating): every business in the user's list, for each row of ``requests``."""
    folder = numbered.folder

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, [row] = _Lists.of(folder, pa.Table.from_batches([batch]))
            for i, cell in held.whole(row):
                yield pa.record_batch({"list": batch["list"].take(pa.array(i)), "business_id": batch["business_id"].take(pa.array(i)),
                                       "neighbor_id": held.numbers[cell].astype(np.int64), "rating": held.ratings[cell]})

    return requests.select("list", "n_cells", "business_id").mapInArrow(
        expand, "list long, business_id long, neighbor_id long, rating double")


def cell_scores(numbered: NumberedMatrix, most_raters: int, k: int, exclude_self: bool,
                scale: float, default: float) -> DataFrame:
    """CF score (user_id, business_id, cf_score) of every cell whose business has at most ``most_raters`` raters."""
    folder, files, n_blocks = numbered.folder, numbered.fact_files, numbered.n_blocks

    def scores(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.Table.from_batches(batches).sort_by("list")  # in the order of the held lists
        held, _ = _Lists.of(folder, lists)
        users, known = lists["user_id"].combine_chunks(), _Facts(files)
        slot_of = np.full(len(known.names), -1)
        own = np.flatnonzero((held.numbers % n_blocks == key[0].as_py()) & (known.n_raters[held.numbers] <= most_raters))
        own = own[np.argsort(held.numbers[own], kind="stable")]
        for cells in np.split(own, np.flatnonzero(np.diff(held.numbers[own])) + 1):
            target = held.numbers[cells[0]]
            found = np.full(len(cells), default)
            for i, ranked in _rank(held, target, cells, held.row[cells], known, slot_of, k, exclude_self, scale):
                total = ranked["weight_sum"]
                one = np.flatnonzero(ranked["last"] & (total != 0))
                found[i[one]] = ranked["weighted_sum"][one] / total[one]
            yield pa.record_batch({"user_id": users.take(pa.array(held.row[cells])),
                                   "business_id": known.name(np.full(len(cells), target)), "cf_score": found})

    return _deal(numbered, numbered.users.select("list", "n_cells", "user_id"), most_raters).groupBy("_block").applyInArrow(
        scores, "user_id string, business_id string, cf_score double")
