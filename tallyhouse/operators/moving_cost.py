"""Running position and moving weighted-average cost, computed with a parallel prefix scan.

Buying n units at price c updates position q to q + n and cost p to (q*p + n*c) / (q + n). A sale updates q
to max(q - n, 0) and keeps p, unless the position reaches zero. Each movement is therefore a map q -> max(q + d, 0)
and, once positions are known, a map p -> a*p + b. Both kinds of map are closed under composition
(Blelloch, "Prefix Sums and Their Applications", 1990), so a block of movements reduces to four numbers.

The movements are sorted once into evenly sized blocks. The first pass computes each block's opening position,
a second computes opening costs where needed, and a final pass computes the per-row values. None of the passes
shuffles, and no account or day has to fit in a single task.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.ordering import BLOCK_COLUMN, sort_with_sequence
from tallyhouse.schema import BOOKING_ORDER, BUY

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quantities are exact decimals so that detecting a zero position doesn't depend on block boundaries.
UNITS = DecimalType(38, 9)
_TICKS_PER_UNIT = 10**UNITS.scale
_MAX_UNITS = 10.0 ** (UNITS.precision - UNITS.scale)
_SAFE_INT64 = 2**61

COMPUTED_COLUMNS = (
    "units_before",
    "units_held",
    "shortfall",
    "cost_before",
    "average_cost",
)
_INPUT_COLUMNS = ("_account", "_change", "_price")
# Ticks are serialized as strings because they can overflow 64 bits.
_CLOSING_SCHEMA = (
    "block long, account string, ticks string, cost double, net string, retained double"
)


class Holding(NamedTuple):
    """A position and its average cost."""

    units: Decimal = Decimal(0)
    cost: float = 0.0


class _AccountState(NamedTuple):
    """An account's balance, with the position in ticks (billionths of a unit).

    `net` is the signed sum of the block's movements so far, and `retained` is the remaining weight of the
    opening cost in `cost`.
    """

    account: str
    ticks: int = 0
    cost: float = 0.0
    net: int = 0
    retained: float = 1.0


def moving_average_cost(
    movements: DataFrame,
    columns: Sequence[str],
    account: str | None = None,
    opening: Holding = Holding(),
    exact: bool = False,
) -> DataFrame:
    """Apply the movements in date and id order, and return `columns` from the input and COMPUTED_COLUMNS.

    If `account` is set, each value of that column has its own balance starting at zero; otherwise all movements
    share one balance starting at `opening`. `shortfall` is the quantity sold in excess of the position. If `exact`
    is set, positions are decimals that can be used as a later call's `opening`. The result also includes BLOCK_COLUMN
    and SEQUENCE_COLUMN from `ordering.sort_with_sequence`. An infinite quantity or price fails the job.
    """
    order_by = [account, *BOOKING_ORDER] if account else BOOKING_ORDER
    passthrough_cols = [name for name in columns if name not in COMPUTED_COLUMNS]
    inputs = (F.col(account) if account else F.lit(""), _signed_units(), F.col("price"))
    blocks = sort_with_sequence(
        movements,
        order_by,
        [*passthrough_cols, *map(Column.alias, inputs, _INPUT_COLUMNS)],
    )
    openings = _compute_opening_states(
        blocks, _AccountState("", _decimal_to_ticks(opening.units), opening.cost)
    )

    computed_cols = [name for name in columns if name in COMPUTED_COLUMNS]
    fields = [
        StructField(
            name, UNITS if exact and name.startswith("units_") else DoubleType()
        )
        for name in computed_cols
    ]
    schema = StructType([*blocks.drop(*_INPUT_COLUMNS).schema, *fields])
    return blocks.mapInArrow(partial(_compute_block_costs, openings, fields), schema)


def units_to_ticks(units: Column) -> Column:
    """Convert units to integer ticks, since Spark would round sums of maximum-precision decimals to a lower scale."""
    decimal_units = units.cast(UNITS)
    return F.floor(decimal_units) * _TICKS_PER_UNIT + (
        decimal_units % 1 * _TICKS_PER_UNIT
    ).cast("long")


def ticks_to_units(ticks: Column) -> Column:
    return F.concat(ticks.cast("string"), F.lit(f"e-{UNITS.scale}")).cast("double")


def _signed_units() -> Column:
    quantity = F.col("qtty")
    signed = F.when(F.col("transaction_type") == BUY, quantity).otherwise(-quantity)
    error_message = F.concat(
        F.lit("Quantity or price out of range in transaction "), "transaction_id"
    )
    return F.when(
        (quantity < _MAX_UNITS) & is_finite(F.col("price")), signed
    ).otherwise(F.raise_error(error_message))


def _compute_opening_states(
    blocks: DataFrame, initial_state: _AccountState
) -> dict[int, _AccountState]:
    """Compute the opening state of each block. Only one row per block is collected to the driver."""

    def collect_closing_states(
        df: DataFrame, openings: dict[int, _AccountState]
    ) -> dict[int, _AccountState]:
        rows = (
            df.select(BLOCK_COLUMN, *_INPUT_COLUMNS)
            .mapInArrow(partial(_compute_closing_state, openings), _CLOSING_SCHEMA)
            .collect()
        )
        return {
            row.block: _AccountState(
                row.account, int(row.ticks), row.cost, int(row.net), row.retained
            )
            for row in rows
        }

    if blocks.rdd.getNumPartitions() <= 1:
        return {0: initial_state}
    closings = collect_closing_states(blocks, {0: initial_state})
    openings = _propagate_state(initial_state, closings)

    # All positions are now final. So are the costs, except after a block that never sold its entire opening position.
    stale_blocks = [
        block
        for block, closing in closings.items()
        if openings[block].account == closing.account
        and openings[block].ticks + closing.net > closing.ticks
    ]
    if stale_blocks:
        closings |= collect_closing_states(
            blocks.filter(
                F.col(BLOCK_COLUMN).between(min(stale_blocks), max(stale_blocks))
            ),
            openings,
        )
    return _propagate_state(initial_state, closings)


def _propagate_state(
    state: _AccountState, closings: dict[int, _AccountState]
) -> dict[int, _AccountState]:
    """Propagate `state` through the blocks in order, and return each block's opening state."""
    openings = {}
    for block, closing in sorted(closings.items()):
        openings[block] = state
        carry = (
            state
            if state.account == closing.account
            else _AccountState(closing.account)
        )
        ticks = max(carry.ticks + closing.net, closing.ticks)
        state = _AccountState(
            closing.account, ticks, closing.retained * carry.cost + closing.cost
        )
    return openings


def _compute_closing_state(
    openings: dict[int, _AccountState], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the closing state of the block's last account, assuming an opening cost of zero."""
    state = None
    for batch in batches:
        block = batch[BLOCK_COLUMN][0].as_py()
        state, _ = _process_batch(
            state or openings.get(block, _AccountState(""))._replace(cost=0.0), batch
        )
    if state:
        closing = state._replace(ticks=str(state.ticks), net=str(state.net))
        yield pa.RecordBatch.from_pylist([{"block": block, **closing._asdict()}])


def _compute_block_costs(
    openings: dict[int, _AccountState],
    fields: Sequence[StructField],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = None
    for batch in batches:
        state, values = _process_batch(
            state or openings[batch[BLOCK_COLUMN][0].as_py()], batch
        )
        output_batch = batch.drop_columns(list(_INPUT_COLUMNS))
        for field in fields:
            output_batch = output_batch.append_column(
                field.name, _to_arrow_array(values[field.name], field)
            )
        yield output_batch


def _process_batch(
    state: _AccountState, batch: pa.RecordBatch
) -> tuple[_AccountState, dict[str, np.ndarray]]:
    """Apply one batch of movements. Return the new state and the COMPUTED_COLUMNS values, with quantities in ticks."""
    accounts = batch["_account"]
    deltas = _array_to_ticks(batch["_change"].to_numpy())
    prices = batch["_price"].to_numpy()

    # `group_offsets` counts preceding rows of the same account; `continues_state` marks rows of the account in `state`.
    offsets = np.arange(len(batch))
    is_group_start = np.append(True, pc.not_equal(accounts[1:], accounts[:-1]))
    group_offsets = offsets - np.maximum.accumulate(offsets * is_group_start)
    continues_state = (group_offsets == offsets) & (
        accounts[0].as_py() == state.account
    )

    # Compute positions by composing the maps q -> max(q + delta, 0).
    net, floor = _prefix_scan_affine(
        deltas, np.zeros_like(deltas), group_offsets, np.add, np.maximum
    )
    opening_ticks = (
        continues_state.astype(deltas.dtype if state.ticks < _SAFE_INT64 else object)
        * state.ticks
    )
    position = np.maximum(opening_ticks + net, floor)
    position_before = np.where(is_group_start, opening_ticks, np.roll(position, 1))

    # Compute costs by composing the maps p -> weight * p + increment.
    is_buy = deltas > 0
    denominator = np.maximum(position, 1).astype(float)
    weights = np.where(
        is_buy, position_before.astype(float) / denominator, position > 0
    )
    increments = np.where(is_buy, deltas.astype(float), 0.0) / denominator * prices
    retained, added_cost = _prefix_scan_affine(
        weights, increments, group_offsets, np.multiply, np.add
    )
    opening_cost = continues_state * state.cost
    cost = retained * opening_cost + added_cost
    cost_before = np.where(is_group_start, opening_cost, np.roll(cost, 1))

    carry = state if continues_state[-1] else _AccountState(accounts[-1].as_py())
    new_state = _AccountState(
        carry.account,
        int(position[-1]),
        float(cost[-1]),
        carry.net + int(net[-1]),
        carry.retained * float(retained[-1]),
    )
    return new_state, dict(
        zip(
            COMPUTED_COLUMNS,
            (
                position_before,
                position,
                position - position_before - deltas,
                cost_before,
                cost,
            ),
        )
    )


def _prefix_scan_affine(
    scale: np.ndarray,
    bias: np.ndarray,
    group_offsets: np.ndarray,
    multiply: Callable,
    add: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each map x -> add(multiply(scale, x), bias) with its group's preceding maps by recursive doubling."""
    scale, bias = scale.copy(), bias.copy()
    for step in 2 ** np.arange(int(group_offsets.max()).bit_length()):
        same_group = group_offsets[step:] >= step
        np.copyto(
            bias[step:],
            add(multiply(scale[step:], bias[:-step]), bias[step:]),
            where=same_group,
        )
        np.copyto(scale[step:], multiply(scale[step:], scale[:-step]), where=same_group)
    return scale, bias


def _array_to_ticks(units: np.ndarray) -> np.ndarray:
    """Convert quantities to int64 ticks, or to arbitrary-precision integers if their sum could overflow."""
    scaled = units * _TICKS_PER_UNIT
    rounded = np.rint(scaled)
    # Floating-point rounding can only be wrong for very large quantities or those about halfway between two ticks.
    needs_decimal = (np.abs(scaled) > 1e14) | (np.abs(scaled - rounded) > 0.45)
    ticks = np.where(needs_decimal, 0, rounded).astype(np.int64)
    if np.abs(scaled).sum() >= _SAFE_INT64:
        ticks = ticks.astype(object)
    ticks[needs_decimal] = [
        _decimal_to_ticks(Decimal(str(value))) for value in units[needs_decimal]
    ]
    return ticks


def _decimal_to_ticks(units: Decimal) -> int:
    return int(
        units.scaleb(UNITS.scale, Context(prec=UNITS.precision)).to_integral_value(
            ROUND_HALF_UP
        )
    )


def _to_arrow_array(values: np.ndarray, field: StructField) -> pa.Array:
    """Build an Arrow array for `field`, converting ticks to units and leaving costs unchanged."""
    if field.dataType == UNITS:
        tick_type = pa.decimal128(UNITS.precision, 0)
        ticks = (
            pa.array(values, tick_type)
            if values.dtype == object
            else pa.array(values).cast(tick_type)
        )
        return ticks.view(pa.decimal128(UNITS.precision, UNITS.scale))
    return pa.array(
        values if values.dtype == float else (values / _TICKS_PER_UNIT).astype(float)
    )
