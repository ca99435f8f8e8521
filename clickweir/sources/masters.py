"""Master data files that list the shop's products and known referrers, one per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import all_non_empty
from clickweir.operators.joins import lookup_join
from clickweir.schemas import BIGINT, TEXT, build_schema
from clickweir.sources.datasets import read_table
from clickweir.sources.files import read_lines
from clickweir.storage.keyed import KeyedTable, TableSpec

UNKNOWN_BRAND = "(unknown)"

PRODUCTS = TableSpec(
    "products",
    build_schema(
        product=TEXT, brand=TEXT, product_name=TEXT, first_line_no=BIGINT, copies=BIGINT
    ),
    ("product",),
)


def read_master_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a master file's lines with a `line_no` that is increasing but not necessarily consecutive."""
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_no"), "line"
    )


def listed(lines: DataFrame, column_name: str) -> DataFrame:
    """Return a master file's distinct non-empty lines as `column_name`, with a `listed` flag set to true."""
    return (
        lines.filter(all_non_empty("line"))
        .select(F.col("line").alias(column_name))
        .distinct()
        .withColumn("listed", F.lit(True))
    )


def _parse_brand(product: Column) -> Column:
    return F.when(product.contains(","), F.substring_index(product, ",", 1))


def _parse_product_name(product: Column) -> Column:
    name = F.substr(product, F.instr(product, ",") + 1)
    unquoted = F.replace(
        F.substr(name, F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        (F.length(name) >= 2) & name.startswith('"') & name.endswith('"'), unquoted
    ).otherwise(name)


def build_product_master(lines: DataFrame) -> DataFrame:
    """Deduplicate product lines and split each at its first comma into brand and name.

    Hits reference a product by its full line, so the full line is the key.
    """
    return (
        lines.filter(all_non_empty("line"))
        .groupBy(F.col("line").alias("product"))
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("copies"))
        .withColumns(
            {
                "brand": _parse_brand(F.col("product")),
                "product_name": _parse_product_name(F.col("product")),
            }
        )
        .select(*PRODUCTS.schema.names)
    )


def with_brand(hits: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Add each hit's `brand`, or `UNKNOWN_BRAND` if its product is missing from the master or has no brand."""
    joined = lookup_join(hits, listed(product_lines, "product"), ["product"], "left")
    brand = F.coalesce(
        F.when(F.col("listed"), _parse_brand(F.col("product"))), F.lit(UNKNOWN_BRAND)
    )
    return joined.select(*hits.columns, brand.alias("brand"))


def product_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product master file into a keyed table of products with brand and name."""
    products = KeyedTable.scratch(spark, PRODUCTS)
    products.replace_all(
        build_product_master(read_table(spark, data_dir, "product_lines")), unique=True
    )
    return products.read()


PRODUCT_MASTER_LOAD_SQL = """
SELECT product,
       CASE WHEN contains(product, ',') THEN split_part(product, ',', 1) END AS brand,
       CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END AS product_name,
       min(line_no) AS first_line_no, count(*) AS copies
FROM (SELECT line_no, line AS product, substr(line, instr(line, ',') + 1) AS name FROM product_lines WHERE line <> '')
GROUP BY ALL
"""
