"""`fn_preco_medio(types, qtds, prices)`: the average cost method as a SQL function over parallel arrays.

Returns one (estoque, pm) struct per inventory movement: the resulting position and average cost, rounded to two
decimals. Arithmetic uses 64-bit floating point, and null quantities and prices are treated as 0. The result is
null if an array is null, the lengths differ, or a value is NaN or infinite. The function is pure SQL, so it runs in
the JVM and can be persisted in a catalog. For a whole table of movements, use `operators.moving_cost`.
"""

from importlib.resources import files

from pyspark.sql import SparkSession

COST_FUNCTION = "fn_preco_medio"


def register_cost_function(spark: SparkSession, namespace: str | None = None) -> None:
    """Register the function in a catalog namespace, or as a temporary function if no namespace is given."""
    sql_template = files(__package__).joinpath("average_cost.sql").read_text()
    if namespace:
        spark.sql(
            sql_template.format(kind="FUNCTION", name=f"{namespace}.{COST_FUNCTION}")
        )
    else:
        spark.sql(sql_template.format(kind="TEMPORARY FUNCTION", name=COST_FUNCTION))
