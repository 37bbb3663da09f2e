"""Mixing sources to target weights by balanced sampling: the cube method (Deville, Tillé 2004).

A source that is to give 1.4 times its size has all its documents taken once, and each a second
time with probability 0.4. Independent draws would miss the target by chance. The flight phase
instead moves the probabilities at random, but only in directions that change neither the
source's expected words nor its expected documents, until nearly all are 0 or 1. The landing
phase rounds the last few.

Flight runs on blocks of a source, and then on blocks of what those left undecided, so no task
sees more than a block however large the source is. Texts take no part in it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import ConfigError
from daybook.llm.rows import build_row_key, get_unique_column_name
from daybook.llm.words import WORD_PATTERN, text_or_empty
from daybook.llm.workers import ship_library
from daybook.sources.scratch import ScratchDir

# Flight stops at this many undecided units, and landing tries all their roundings.
LANDING_UNITS = 8

_STEPS_PER_ROUND = 16


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_units: int = 4096,
) -> DataFrame:
    """Decide how often each document is taken. Sizes are in words.

    `weights` has one row of `source` and `weight` per source; the sources share `budget` times
    the size of the corpus as in `source_targets`. The result has `key` (with the field `id`),
    `n_rows`, `size`, `source`, `source_size`, `target` and `copies`. It depends on the rows and
    the seed, not on their order or partitioning.

    A null text has size 0. Null is a source like any other, and one without a weight or without
    words gives nothing. Rows that agree in id, source and text are one unit of `n_rows` rows,
    each of which is taken `copies` times. Other columns are ignored; no rows give no rows.
    """
    if block_units < 4 * LANDING_UNITS:
        raise ConfigError(f"block_units must be at least {4 * LANDING_UNITS}")
    ship_library(docs.sparkSession)
    scratch = ScratchDir(docs.sparkSession)
    sized = docs.select(
        build_row_key(id_column, source_column, text_column).alias("key"),
        F.struct(F.col(source_column).alias("source")).alias("stratum"),
        F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    units = scratch.store(
        sized.groupBy(sized.columns).agg(F.count("*").alias("n_rows"))
    )
    sources = units.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.count("*").alias("n_open"),
    )
    weighted = sources.join(
        weights.select(F.struct("source").alias("stratum"), "weight"), "stratum", "left"
    )
    targets = compute_source_targets(scratch.store(weighted), budget, max_epochs)

    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    undecided = units.join(targets, "stratum").withColumns(
        {
            "lot": F.xxhash64("key", F.lit(seed)),
            "whole": F.floor(epochs),
            "chance": epochs % 1,
        }
    )
    decided = []
    n_open = targets.agg(F.max("n_open")).first()[0] or 0
    n_blocks = F.ceil(F.col("n_open") / block_units)
    while n_open > block_units:
        flown = scratch.store(
            _balance_blocks(undecided.withColumn("block", F.pmod("lot", n_blocks)))
        )
        is_open = F.col("chance") % 1 > 0
        decided.append(flown.filter(~is_open))
        undecided = flown.filter(is_open).withColumn("n_open", n_blocks * LANDING_UNITS)
        n_open = math.ceil(n_open / block_units) * LANDING_UNITS
    decided.append(_balance_blocks(undecided.withColumn("block", F.lit(0)), land=True))

    copies = (F.col("whole") + F.col("chance")).cast("long").alias("copies")
    return reduce(DataFrame.unionByName, decided).select(
        "key", "n_rows", "size", "stratum.source", "source_size", "target", copies
    )


def apply_mix(
    docs: DataFrame,
    mix: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Each row, with all its columns, as often as the result of `draw_mix` takes it."""
    key = get_unique_column_name(docs, "key")
    copies = get_unique_column_name(docs, "copies")
    taken = mix.filter("copies > 0").select(
        F.col("key").alias(key), F.col("copies").alias(copies)
    )
    return (
        docs.withColumn(key, build_row_key(id_column, source_column, text_column))
        .join(taken, key)
        .withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
        .drop(key, copies)
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add `target` to one row per source with its `source_size` and `weight`.

    `budget` times all sizes is shared by weight. A target stops at `max_epochs` times the
    source's size, and the excess is shared again until no source is above that.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    ceiling = F.col("source_size") * float(max_epochs)
    per_weight = 0.0
    while True:
        is_full = (weight > 0) & (ceiling <= weight * per_weight)
        rest = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_full, ceiling).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(rest, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= per_weight:
            return sources.withColumn("target", F.least(ceiling, weight * per_weight))
        per_weight = raised


def run_flight_phase(
    chance: np.ndarray, totals: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Drive all but `LANDING_UNITS` chances to 0 or 1, keeping `chance @ totals` as it is.

    `totals` has two columns, so any three units have a direction in the null space of both
    constraints, and all triples can step at once. Between such rounds the largest units are
    decided, while many others are still open to make up for them; so small ones are left to land.
    """
    chance = chance.copy()
    for turn in count(1):
        undecided = np.flatnonzero(chance % 1)
        if len(undecided) <= LANDING_UNITS:
            return chance
        groups = undecided[None]
        direction = _project_largest_unit(chance[undecided], totals[undecided])[None]
        is_round = (
            turn % _STEPS_PER_ROUND == 0 and len(undecided) > 4 * _STEPS_PER_ROUND
        )
        if is_round or not direction.any():
            groups = random.permutation(undecided)[: len(undecided) // 3 * 3].reshape(
                -1, 3
            )
            direction = np.cross(totals[groups, 0], totals[groups, 1])
            same_size = ~direction.any(1)
            direction[same_size] = np.cross(totals[groups[same_size], 0], [0, 0, 1])
        chance[groups] = _step_to_cube_face(chance[groups], direction, random)


def landing(chance: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the few open chances in the way that disturbs the totals least, words above all."""
    undecided = np.flatnonzero(chance % 1)
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    rows_off, words_off = np.abs((roundings - chance[undecided]) @ totals[undecided]).T
    landed = chance.copy()
    landed[undecided] = roundings[np.lexsort((rows_off, words_off.round(6)))[0]]
    return landed


def _project_largest_unit(chance: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The largest unit's axis projected on the null space; zero if the rest cannot offset it."""
    freedom = np.sqrt(chance * (1 - chance))
    constraints = freedom[:, None] * totals / np.maximum(totals.max(0), 1)
    axis = np.arange(len(chance)) == totals[:, 1].argmax()
    rest = axis - constraints @ np.linalg.lstsq(constraints, axis)[0]
    return freedom * rest * (np.abs(rest).max() > 1e-6)


def _step_to_cube_face(
    now: np.ndarray, direction: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Move each row to a face of the cube, either way, at odds that keep its expectation."""
    speed = np.maximum(np.abs(direction), 1e-100)
    forwards = (np.where(direction > 0, 1 - now, now) / speed).min(1)
    backwards = (np.where(direction > 0, now, 1 - now) / speed).min(1)
    goes_forwards = random.random(len(now)) * (forwards + backwards) < backwards
    moved = now + np.where(goes_forwards, forwards, -backwards)[:, None] * direction
    return np.where(np.abs(moved - moved.round()) < 1e-9, moved.round(), moved)


def _balance_blocks(units: DataFrame, land: bool = False) -> DataFrame:
    def balance_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("lot")
        n_rows = block["n_rows"].to_numpy().astype(np.float64)
        totals = np.column_stack([n_rows, n_rows * block["size"].to_numpy()])
        random = np.random.default_rng(block["lot"].to_numpy().view(np.uint64).sum())
        chance = run_flight_phase(block["chance"].to_numpy(), totals, random)
        chance = landing(chance, totals) if land else chance
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(chance)
        )

    # Grouped by two plain columns, all blocks would stay in the task that joined their source.
    return units.groupBy(F.struct("stratum", "block")).applyInArrow(
        balance_block, units.schema
    )
