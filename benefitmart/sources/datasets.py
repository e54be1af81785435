"""Readers for the named datasets used by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from benefitmart import storage

# Landing subfolders for monthly extracts and corrected months, as recorded in the landing log.
EXTRACTS_FOLDER = "detalhado"
CORRECTIONS_FOLDER = "reenvios"


@dataclass(frozen=True)
class Datasets:
    """Reader for a folder that stores each dataset as ``<name>.parquet``, either a file or a folder of part files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a dataset by name."""
        return self.spark.read.parquet(
            storage.escape_glob(storage.join(self.folder, f"{name}.parquet"))
        )

    def payments(self) -> DataFrame:
        """Read the typed extract rows, each with its ``file_id``.

        In addition to the extract columns, the dataset has ``mes_referencia`` (here, the month the instalment was
        owed for) and ``cpf_favorecido`` (a masked tax number).
        """
        return self.read("benefit_payments")

    def resent_payments(self) -> DataFrame:
        """Read the corrected extract rows, each with its ``file_id``.

        All extract columns are strings, and the month and code columns use alternative names.
        """
        return self.read("resent_payments")

    def slices(self) -> DataFrame:
        """Read the slice rows, each with its ``file_id`` and the sender's batch label ``lote``.

        ``layout`` is ``minimal`` if the source file lacked the date and uplifted total columns.
        """
        return self.read("reduced_slices")

    def extracts(self) -> list[DataFrame]:
        """Read the payment-level datasets, both original and resent."""
        return [self.payments(), self.resent_payments()]

    def deliveries(self) -> list[DataFrame]:
        """Read the contents of all landed files, both extracts and slices."""
        return [*self.extracts(), self.slices()]

    def fact(self) -> DataFrame:
        """Read the stored fact table."""
        return self.read("fact_history")

    def landing_files(self) -> DataFrame:
        """Read the landing log, which has a unique ``file_id``, ``file_path``, ``arrived_at`` and ``header_names``."""
        return self.read("landing_files")

    def municipalities(self) -> DataFrame:
        """Read the official municipality dimension: one row per code, with name and state.

        ``cod_ibge`` is the statistical office's code, and ``cod_sucessor`` is the successor municipality after a merger.
        """
        return self.read("dim_municipalities")

    def population(self) -> DataFrame:
        """Read the ``populacao`` estimates by ``cod_ibge``, year (``ano``) and publication date (``publicado_em``)."""
        return self.read("dim_population")

    def states(self) -> DataFrame:
        """Read the state dimension: one row per ``uf``, with its region (``regiao``)."""
        return self.read("dim_states")

    def declared_genders(self) -> DataFrame:
        """Read the declared genders, one row per ``answer_id``.

        Each row has the beneficiary's id and name, ``genero_declarado`` and ``answered_at``.
        """
        return self.read("declared_genders")
