"""Helpers for building small test DataFrames and Parquet files. All names, IDs and amounts are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from math import isnan
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_MONEY = pa.decimal128(18, 2)


class Shape:
    """A test dataset schema that maps short aliases to (column name, data type, default value)."""

    def __init__(self, **columns: tuple[str, pa.DataType, object]) -> None:
        self.columns = columns
        self.schema = pa.schema(
            [(column_name, data_type) for column_name, data_type, _ in columns.values()]
        )

    def table(self, *rows: Mapping) -> pa.Table:
        """Build an Arrow table from rows keyed by alias, using defaults for omitted columns."""
        assert all(alias in self.columns for row in rows for alias in row)
        values = [
            [row.get(alias, default) for row in rows]
            for alias, (_, _, default) in self.columns.items()
        ]
        return pa.table(values, schema=self.schema)

    def frame(self, spark: SparkSession, *rows: Mapping) -> DataFrame:
        """Return the result of :meth:`table` as a DataFrame."""
        return spark.createDataFrame(self.table(*rows))

    def write(
        self, path: Path, *rows: Mapping, headers: Sequence[str] | None = None
    ) -> str:
        """Write the result of :meth:`table` to a Parquet file, optionally renaming the columns to ``headers``."""
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            self.table(*rows).rename_columns(headers or self.schema.names), path
        )
        return str(path)

    def without(self, *aliases: str) -> "Shape":
        """Return a copy of this schema without the given columns."""
        return Shape(
            **{
                alias: column
                for alias, column in self.columns.items()
                if alias not in aliases
            }
        )


PAYMENTS = Shape(
    file=("file_id", _LONG, 1),
    month=("mes_competencia", _INT, 202607),
    owed=("mes_referencia", _INT, 202607),
    state=("uf", _TEXT, "SP"),
    code=("cod_municipio_siafi", _TEXT, "0643"),
    place=("nome_municipio", _TEXT, "ALFA"),
    tax_number=("cpf_favorecido", _TEXT, "***.000.000-**"),
    id=("nis_favorecido", _TEXT, "001"),
    name=("nome_favorecido", _TEXT, "MARIA TESTE"),
    amount=("valor_parcela", _DOUBLE, 600.0),
)
RESENT = Shape(
    file=("file_id", _LONG, 2),
    month=("mes_referencia", _TEXT, "202607"),
    state=("uf", _TEXT, "SP"),
    code=("codigo_municipio_siafi", _TEXT, "0643"),
    place=("nome_municipio", _TEXT, "ALFA"),
    id=("nis_favorecido", _TEXT, "001"),
    name=("nome_favorecido", _TEXT, "MARIA TESTE"),
    amount=("valor_parcela", _TEXT, "600.00"),
    remark=("observacao", _TEXT, None),
)
SLICES = Shape(
    file=("file_id", _LONG, 3),
    layout=("layout", _TEXT, "full"),
    date=("data", pa.date32(), date(2026, 7, 1)),
    gender=("genero", _TEXT, "Feminino"),
    month=("mes_competencia", _INT, 202607),
    place=("nome_municipio", _TEXT, "ALFA"),
    code=("cod_municipio_siafi", _TEXT, "0643"),
    other_code=("codigo_municipio_siafi", _TEXT, None),
    count=("total_beneficiarios", _INT, 2),
    state=("uf", _TEXT, "SP"),
    paid=("valor_total_pago", _DOUBLE, 1000.0),
    uplifted=("valor_total_pago_novo", _DOUBLE, 1150.4),
    label=("lote", _TEXT, "A"),
)
FACT = Shape(
    date=("data", pa.date32(), date(2026, 7, 1)),
    gender=("genero", _TEXT, "Feminino"),
    month=("mes_competencia", _INT, 202607),
    place=("nome_municipio", _TEXT, "ALFA"),
    code=("cod_municipio_siafi", _LONG, 643),
    count=("total_beneficiarios", _LONG, 1),
    state=("uf", _TEXT, "SP"),
    paid=("valor_total_pago", _MONEY, Decimal("100.00")),
    uplifted=("valor_total_pago_novo", _MONEY, Decimal("115.04")),
)
LANDING = Shape(
    file=("file_id", _LONG, 1),
    path=("file_path", _TEXT, "a.parquet"),
    arrived=("arrived_at", pa.timestamp("us"), None),
    headers=("header_names", pa.list_(_TEXT), None),
)
MUNICIPALITIES = Shape(
    code=("cod_municipio_siafi", _LONG, 643),
    statistical_code=("cod_ibge", _LONG, 1),
    place=("nome_municipio", _TEXT, "Alfa"),
    state=("uf", _TEXT, "SP"),
    successor=("cod_sucessor", _LONG, None),
)
POPULATION = Shape(
    statistical_code=("cod_ibge", _LONG, 1),
    year=("ano", _INT, 2026),
    people=("populacao", _LONG, 1000),
    published=("publicado_em", pa.date32(), date(2026, 1, 1)),
)
STATES = Shape(
    state=("uf", _TEXT, "SP"),
    name=("nome_uf", _TEXT, "Estado"),
    region=("regiao", _TEXT, "Sudeste"),
)
ANSWERS = Shape(
    answer=("answer_id", _LONG, 1),
    id=("nis_favorecido", _TEXT, "001"),
    name=("nome_favorecido", _TEXT, "MARIA TESTE"),
    gender=("genero_declarado", _TEXT, "Feminino"),
    answered=("answered_at", pa.timestamp("us"), None),
)


def frame(spark: SparkSession, **columns: Sequence | pa.Array) -> DataFrame:
    """Create a DataFrame from a sequence of values for each column."""
    return spark.createDataFrame(pa.table(columns))


def make_payments_failing_until_written(
    spark: SparkSession, output_dir: Path
) -> DataFrame:
    """Generate valid and invalid payments from two files; the task fails unless a new part file appears in ``output_dir`` while it runs."""
    [batch] = PAYMENTS.table(*[{}, {"file": 2, "month": 0}] * 500).to_batches()
    existing_paths = set(output_dir.glob("*"))

    def generate_batches(_batches):
        for _ in range(1000):
            yield batch
            if any(
                any(new_path.rglob("part-*"))
                for new_path in set(output_dir.glob("*")) - existing_paths
            ):
                return
        raise RuntimeError("A million rows were held back before the first was written")

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, PAYMENTS.frame(spark, {}).schema
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with NaN after regular values and nulls last."""

    def sort_key(value: object) -> tuple:
        if value is None:
            return (2,)
        return (1,) if isinstance(value, float) and isnan(value) else (0, value)

    return sorted(rows, key=lambda row: list(map(sort_key, row)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of a DataFrame's input files."""
    return {local_path(uri) for uri in df.inputFiles()}


def local_path(uri: str) -> Path:
    """Convert a file URI reported by Spark to a local path."""
    return Path(unquote(urlparse(uri).path))
