"""Packing documents into few sequences of fixed length, by linear grouping.

Documents longer than a sequence are cut into full sequences and a rest.  All
pieces then go into bins of one sequence each:

1. Large pieces are sorted by length and grouped into groups of equal size.
   Every length is rounded up to the largest of its group, so few sizes remain.
2. For those few sizes, configurations (how many pieces of each size share a
   bin) are generated as columns of a covering program until none improves it.
3. The program's solution, rounded down, gives the number of bins of each
   configuration; the actual pieces take the places of their group's size.
4. The room left over goes to the remaining large pieces and then to the small
   ones, each into the fullest bin where it fits (best fit).

Only the number of pieces of each length, at most one number for each possible
length, is needed to plan the bins.  The plan is a list of bin patterns with
counts, so its size does not grow with the corpus, and Spark then hands the
pieces of each length to their places by rank.

Null texts count as empty and hold the end id alone.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenwise.llm.tokens import process_encoder
from screenwise.session import ship_library, written

CAPACITY = 2048
END_ID = 0
#: Pieces longer than this share of a sequence are grouped; shorter ones fill gaps.
#: The bins are planned for each of these shares, and the plan with the fewest is taken.
#: At one half, every large piece has a bin of its own, and the rest is plain best fit.
LARGE_SHARES = (1 / 8, 1 / 4, 1 / 2)
GROUPS = 40
MAX_COLUMNS = 400


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    ship_library(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_encoder(tokenizer), np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, piece, length, crc = [], [], [], []
                for i, ids in enumerate(encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[a : a + 4 * capacity]
                        row.append(i)
                        piece.append(k)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                piece = np.array(piece, dtype=np.int32)
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _best_configuration(sizes: list[int], values: np.ndarray, limits: list[int], capacity: int) -> tuple[float, tuple[int, ...]]:
    """The most valuable set of sizes that fits into one bin (a bounded knapsack)."""
    best = np.zeros(capacity + 1)
    chosen: list[np.ndarray] = []
    for size, value, limit in zip(sizes, values, limits, strict=True):
        take, total = np.zeros(capacity + 1, dtype=np.int32), best.copy()
        for n in range(1, min(limit, capacity // size) + 1):
            other = np.full(capacity + 1, -1.0)
            other[n * size :] = best[: capacity + 1 - n * size] + n * value
            better = other > total + 1e-12
            total[better], take[better] = other[better], n
        best = total
        chosen.append(take)
    room, found = capacity, []
    for size, take in zip(reversed(sizes), reversed(chosen), strict=True):
        found.append(int(take[room]))
        room -= found[-1] * size
    return float(best[capacity]), tuple(reversed(found))


def _cover(columns: list[tuple[int, ...]], demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest bins, in fractions, that hold ``demand`` with the given
    configurations, and each size's price (revised simplex method).

    The first configurations, one for each size, hold that size alone.
    """
    matrix = np.array(columns, dtype=float).T
    basis = list(range(len(demand)))
    for _ in range(50 * len(demand)):
        inverse = np.linalg.inv(matrix[:, basis])
        amount, prices = inverse @ demand, inverse.sum(axis=0)
        gain = prices @ matrix - 1
        enter = int(gain.argmax())
        if gain[enter] < 1e-9:
            break
        direction = inverse @ matrix[:, enter]
        steps = np.where(direction > 1e-9, np.maximum(amount, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[int(steps.argmin())] = enter
    solution = np.zeros(len(columns))
    solution[basis] = np.maximum(np.linalg.solve(matrix[:, basis], demand), 0)
    return solution, np.linalg.inv(matrix[:, basis]).sum(axis=0)


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations of rounded sizes and how many bins take each, rounded down."""
    demand = np.array(counts, dtype=float)
    columns = [tuple(min(capacity // s, c) if i == k else 0 for i in range(len(sizes))) for k, (s, c) in enumerate(zip(sizes, counts, strict=True))]
    while True:
        solution, prices = _cover(columns, demand)
        value, column = _best_configuration(sizes, np.maximum(prices, 0), counts, capacity)
        if value <= 1 + 1e-6 or column in columns or len(columns) >= MAX_COLUMNS:
            return [(c, int(x + 1e-9)) for c, x in zip(columns, solution, strict=True) if x + 1e-9 >= 1]
        columns.append(column)


class _Bins:
    """Bins as patterns (sorted lengths) with counts, ordered by the room left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, Counter] = {}
        self.rooms: list[int] = []

    def add(self, pattern: tuple[int, ...], n: int) -> None:
        room = self.capacity - sum(pattern)
        if room not in self.by_room:
            self.by_room[room] = Counter()
            bisect.insort(self.rooms, room)
        self.by_room[room][pattern] += n

    def place(self, length: int, n: int) -> None:
        """Put ``n`` pieces of one length each into the fullest bin with room."""
        while n:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = self.capacity // length
                full, rest = divmod(n, each)
                if full:
                    self.add((length,) * each, full)
                if rest:
                    self.add((length,) * rest, 1)
                return
            room = self.rooms[at]
            patterns = self.by_room[room]
            pattern, there = next(iter(patterns.items()))
            each = min(room // length, n)
            moved = min(there, n // each)
            if moved == there:
                del patterns[pattern]
                if not patterns:
                    del self.by_room[room]
                    self.rooms.pop(at)
            else:
                patterns[pattern] = there - moved
            self.add((*pattern, *(length,) * each), moved)
            n -= moved * each

    def patterns(self) -> list[tuple[tuple[int, ...], int]]:
        return [x for room in self.rooms for x in self.by_room[room].items()]


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Bin patterns (lengths that share a sequence) with the number of bins of
    each, for ``counts`` pieces of each length.  All pieces have a place, in no
    more bins than best fit by falling length needs."""
    plans = [_plan_bins(counts, capacity, share) for share in LARGE_SHARES]
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _plan_bins(counts: dict[int, int], capacity: int, large_share: float) -> list[tuple[tuple[int, ...], int]]:
    left = Counter({length: n for length, n in counts.items() if n})
    bins = _Bins(capacity)
    if left[capacity]:
        bins.add((capacity,), left.pop(capacity))
    large = sorted((length for length in left if length > capacity * large_share), reverse=True)
    total = sum(left[length] for length in large)
    if large:
        share = -(-total // GROUPS)
        members: list[list[list[int]]] = [[]]  # per group: lengths and counts, longest first
        room = share
        for length in large:
            n = left[length]
            while n:
                if not room:
                    members.append([])
                    room = share
                taken = min(n, room)
                members[-1].append([length, taken])
                n, room = n - taken, room - taken
        sizes = [group[0][0] for group in members]
        demand: dict[int, int] = {}
        for size, group in zip(sizes, members, strict=True):
            demand[size] = demand.get(size, 0) + sum(n for _, n in group)
        pool = {size: [x for s, group in zip(sizes, members, strict=True) if s == size for x in group] for size in demand}
        for configuration, n in _configurations(list(demand), list(demand.values()), capacity):
            places = [size for size, k in zip(demand, configuration, strict=True) for _ in range(k)]
            while n:  # the actual pieces take the places, in runs of equal patterns
                heads: list[list[int]] = []
                used: Counter = Counter()
                for size in places:
                    while pool[size] and not pool[size][0][1]:
                        pool[size].pop(0)
                    if pool[size] and used[id(pool[size][0])] < pool[size][0][1]:
                        heads.append(pool[size][0])
                        used[id(pool[size][0])] += 1
                    elif len(pool[size]) > 1:
                        heads.append(pool[size][1])
                        used[id(pool[size][1])] += 1
                if not heads:
                    break
                runs = min([n, *(x[1] // used[id(x)] for x in heads)])
                if not runs:
                    break
                pattern = tuple(x[0] for x in heads)
                for x in heads:
                    x[1] -= runs
                    left[x[0]] -= runs
                bins.add(pattern, runs)
                n -= runs
    for length in sorted(left, reverse=True):
        if left[length]:
            bins.place(length, left[length])
    return bins.patterns()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) with ``sequence_id`` and ``offset``.

    Pieces of a length are numbered within hash buckets whose sizes are known, so
    no task sorts all pieces of a length; each number has its place in the plan.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256)).cast("int")), "pieces")
    sizes = pieces.groupBy("length", "part").count()
    within = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written(sizes.withColumn("before", F.coalesce(F.sum("count").over(within), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each pattern and place in it: which numbers of that length it takes.
    taken: Counter = Counter()
    rows, first = [], 0
    for pattern, n in plan_bins(counts, capacity):
        offset = 0
        for length, each in Counter(pattern).items():
            rows.append((length, taken[length], taken[length] + n * each, each, first, offset))
            taken[length] += n * each
            offset += length * each
        first += n
    runs = spark.createDataFrame(rows, "length long, low long, high long, each int, first_sequence long, first_offset int")
    runs = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "each", "first_sequence", "first_offset"))).alias("runs"))

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("rank", F.row_number().over(order) - 1).join(sizes.select("length", "part", "before"), ["length", "part"])
    # The plan has one row for each length at most; a join by length would put all full pieces into one task.
    numbered = numbered.withColumn("number", F.col("rank") + F.col("before")).join(F.broadcast(runs), "length")
    run = F.filter("runs", lambda r: (r["low"] <= F.col("number")) & (F.col("number") < r["high"]))[0]
    placed = numbered.withColumn("run", run).withColumn("at", F.col("number") - F.col("run.low"))
    sequence = F.col("run.first_sequence") + F.floor(F.col("at") / F.col("run.each"))
    offset = F.col("run.first_offset") + F.pmod(F.col("at"), F.col("run.each")) * F.col("length")
    placed = placed.withColumn("sequence_id", sequence.cast("long")).withColumn("offset", offset.cast("long"))
    return placed.drop("part", "rank", "before", "number", "runs", "run", "at")
