"""Read and write relational database tables over JDBC."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scoreduel.schemas import LOAN_ID
from scoreduel.sources.files import Folder
from scoreduel.workspace import (
    is_single_process,
    new_folder,
    repartition_for_parallelism,
)

URL_SETTING = "spark.scoreduel.jdbc.url"
CONNECTIONS_SETTING = "spark.scoreduel.jdbc.connections"
DEFAULT_CONNECTIONS = 8
BATCH_ROWS = 10_000

_SAMPLED_KEYS_PER_CONNECTION = 200
_RANDOM_FUNCTIONS = {
    "mysql": "RAND()",
    "mariadb": "RAND()",
    "oracle": "DBMS_RANDOM.VALUE",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` holds the user, password and any other JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.scoreduel.jdbc.url``, or a new embedded Derby database.

        Only one JVM can open an embedded database, so the setting is required on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        folder = Folder(spark, new_folder(spark, "database")).uri
        if not (is_single_process(spark) and folder.startswith("file:")):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(f"jdbc:derby:{folder.removeprefix('file:')};create=true")

    @property
    def product(self) -> str:
        """The database type, taken from the JDBC URL's subprotocol."""
        return self.url.split(":")[1]

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Drop and recreate ``table`` from ``df``; each task inserts in one transaction.

        Inserts cost far more than scans, so input from a few small files is repartitioned across connections.
        """
        self._write(table, repartition_for_parallelism(df), "overwrite")

    def recreate_table(self, spark: SparkSession, table: str, definition: str) -> None:
        """Drop ``table`` if it exists and create an empty one from a DDL list of columns and constraints."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        settings = spark._jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": table}
        )
        options = jdbc.JdbcOptionsInWrite(settings)
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            if jdbc.JdbcUtils.tableExists(connection, options):
                jdbc.JdbcUtils.dropTable(connection, table, options)
            connection.createStatement().executeUpdate(
                f"CREATE TABLE {table} ({definition})"
            )
        finally:
            connection.close()

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table; each task inserts in one transaction."""
        if self.product != "derby":
            self._write(table, df, "append")
            return
        # Spark binds null strings as CLOBs, which Derby rejects for varchar, so omit those columns from each insert.
        null_cols = F.concat_ws(
            ",",
            *(
                F.when(F.isnull(name), name)
                for name, dtype in df.dtypes
                if dtype == "string"
            ),
        )
        for (names,) in df.select(null_cols).distinct().collect():
            self._write(
                table, df.filter(null_cols == names).drop(*names.split(",")), "append"
            )

    def select(self, spark: SparkSession, query: str) -> list[Row]:
        """Run a query in the database and collect its rows to the driver. Intended for small results."""
        return (
            spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=query)
            .load()
            .collect()
        )

    def count_rows(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(
            self.select(spark, f"SELECT COUNT(*) AS row_total FROM {table}")[0][0]
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str = LOAN_ID,
        row_count: int | None = None,
    ) -> DataFrame:
        """Read a table in parallel, split into ranges of ``partition_column`` with roughly equal row counts.

        Range boundaries are quantiles of a sample taken in the database, so outliers do not skew them. Hot keys
        are split further by the sum of the other integer columns; exact duplicates cannot be split. Filters
        and projections on the result are pushed down to the database.
        """
        column = self.quoted(spark, partition_column)
        max_connections = _get_max_connections(spark)
        row_count = self.count_rows(spark, table) if row_count is None else row_count
        fraction = min(
            1.0, _SAMPLED_KEYS_PER_CONNECTION * max_connections / max(row_count, 1)
        )
        sample_filter = f"{column} IS NOT NULL AND {_RANDOM_FUNCTIONS.get(self.product, 'RANDOM()')} <= {fraction:.15f}"
        tie_break = self._sum_of_integers(spark, table, without=partition_column)
        sample = self.select(
            spark,
            f"SELECT {column}, {tie_break} AS tie_break FROM {table} WHERE {sample_filter}",
        )
        predicates = _build_partition_predicates(
            column, tie_break, sorted(sample), max_connections
        )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _sum_of_integers(self, spark: SparkSession, table: str, without: str) -> str:
        schema = (
            spark.read.jdbc(self.url, table, properties=dict(self.properties))
            .drop(without)
            .schema
        )
        names = [
            self.quoted(spark, column.name)
            for column in schema
            if isinstance(column.dataType, IntegralType)
        ]
        return " + ".join(
            ["CAST(0 AS DECIMAL(25, 0))", *(f"COALESCE({name}, 0)" for name in names)]
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            batchsize=BATCH_ROWS, numPartitions=_get_max_connections(df.sparkSession)
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))


def _get_max_connections(spark: SparkSession) -> int:
    """Return the session's limit on concurrent JDBC read or write tasks."""
    return int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))


def _build_partition_predicates(
    column: str, tie_break: str, sample: Sequence[Row], num_partitions: int
) -> list[str]:
    """Build SQL predicates that partition a table at the quantiles of a sorted (``column``, ``tie_break``) sample.

    Each predicate excludes all earlier ones, so every row matches exactly one regardless of database collation.
    """
    key_counts = Counter(value for value, _ in sample)
    boundaries = {}
    for value, tie_value in (
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ):
        below = f"{column} < {_to_sql_literal(value)}"
        at_or_above = f"{column} >= {_to_sql_literal(value)}"
        if key_counts[value] > max(1, len(sample) / num_partitions / 4):
            below = f"({below} OR {column} = {_to_sql_literal(value)} AND {tie_break} < {tie_value})"
            at_or_above = f"NOT {below}"
        boundaries[below] = at_or_above
    lower_bounds = list(boundaries.values())
    upper_bounds = [*boundaries, "1 = 1"]
    first, *rest = (
        " AND ".join([*lower_bounds[:i], upper_bound])
        for i, upper_bound in enumerate(upper_bounds)
    )
    return [
        f"{first} OR {column} IS NULL",
        *(f"{column} IS NOT NULL AND {predicate}" for predicate in rest),
    ]


def _to_sql_literal(value: int | str) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
