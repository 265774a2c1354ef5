"""Pack and unpack movements as parallel arrays, the input format of the SQL cost function."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.average_cost import COST_FUNCTION, register_cost_function
from tallyhouse.functions.dates import month_key
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.operators.ordering import sort_with_sequence, with_row_number
from tallyhouse.schema import BOOKING_ORDER

ARRAY_NAMES = {
    "transaction_id": "ids",
    "transaction_date": "dates",
    "transaction_type": "types",
    "qtty": "qtds",
    "price": "prices",
}
_LIST_KEYS = ("customer_id", "mes")


def pack_by_customer_and_month(movements: DataFrame) -> DataFrame:
    """Return one row per customer and month, with its movements as five parallel arrays in booking order.

    Each array is a single value and must fit in one task. Use `pack_in_parts` if a customer's month may be too large.
    """
    return _pack_arrays(
        movements.withColumn("mes", month_key("transaction_date")), _LIST_KEYS
    )


def pack_in_parts(movements: DataFrame, max_length: int = 100) -> DataFrame:
    """Pack each customer's monthly movements into parts of at most `max_length`, with `part_no` starting at 1."""
    monthly = movements.withColumn("mes", month_key("transaction_date"))
    numbered = with_row_number(
        sort_with_sequence(monthly, ["customer_id", *BOOKING_ORDER]), "row_no"
    )
    offsets = numbered.groupBy(*_LIST_KEYS).agg(F.min("row_no").alias("first_row_no"))
    with_offsets = salted_lookup_join(
        numbered, offsets, _LIST_KEYS, spread_by="transaction_id"
    )
    part_no = F.floor((F.col("row_no") - F.col("first_row_no")) / max_length) + 1
    return _pack_arrays(
        with_offsets.withColumn("part_no", part_no), [*_LIST_KEYS, "part_no"]
    )


def unpack_with_costs(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each well-formed list into one row per movement, with the resulting position and average cost."""
    register_cost_function(packed.sparkSession)
    with_costs = packed.withColumn(
        "states",
        F.call_function(COST_FUNCTION, *map(F.col, ("types", "qtds", "prices"))),
    )
    elements = F.posexplode(F.arrays_zip("types", "qtds", "prices", "states")).alias(
        "element_no", "element"
    )
    return with_costs.select(*keys, elements).select(
        *keys,
        F.col("element_no").cast("long"),
        *(
            F.col("element")[ARRAY_NAMES[name]].alias(name)
            for name in ("transaction_type", "qtty", "price")
        ),
        "element.states.*",
    )


def _pack_arrays(movements: DataFrame, keys: Sequence[str]) -> DataFrame:
    movement = F.struct(*BOOKING_ORDER, "transaction_type", "qtty", "price")
    packed = movements.groupBy(*keys).agg(
        F.sort_array(F.collect_list(movement)).alias("movements")
    )
    return packed.select(
        *keys,
        *(
            F.col("movements")[column].alias(array_name)
            for column, array_name in ARRAY_NAMES.items()
        ),
    )
