"""Entity resolution for beneficiaries registered under multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from benefitmart.columns import BENEFICIARY_ID, FULL_NAME, TAX_NUMBER
from benefitmart.functions.names import fold
from benefitmart.operators.graphs import connected_components
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import has_id
from benefitmart.workspace import materialize, staged


def link_ids(payments: DataFrame) -> DataFrame:
    """Map each ID to a ``person_id`` (the person's smallest ID) and that person's ID count, ``n_ids``.

    Two IDs match if they were paid under the same masked tax number and normalised name. Matches are transitive,
    so they carry across name changes. To keep the graph small, IDs that share a match key are linked to the
    smallest of them rather than pairwise, and unmatched IDs (the vast majority) are left out of it.
    """
    names = (
        payments.filter(has_id())
        .select(BENEFICIARY_ID, TAX_NUMBER, FULL_NAME)
        .distinct()
    )
    # Stage names and tax numbers temporarily so that only the result remains on disk.
    with staged(names.withColumn(FULL_NAME, fold(FULL_NAME))) as identities:
        return materialize(_resolve_person_ids(identities))


def _resolve_person_ids(identities: DataFrame) -> DataFrame:
    join_keys = [TAX_NUMBER, FULL_NAME]
    matchable = identities.filter((col(TAX_NUMBER) != "") & (col(FULL_NAME) != ""))
    shared_keys = (
        matchable.groupBy(*join_keys)
        .agg(F.min(BENEFICIARY_ID).alias("a"), F.max(BENEFICIARY_ID).alias("largest"))
        .filter(col("a") != col("largest"))
    )
    components = connected_components(
        lookup_join(matchable, shared_keys, join_keys, "inner").withColumnRenamed(
            BENEFICIARY_ID, "b"
        )
    )

    component_sizes = components.groupBy("root").agg((count("*") + 1).alias("n_ids"))
    id_mapping = lookup_join(components, component_sizes, ["root"]).unionByName(
        component_sizes.withColumn("node", col("root"))
    )
    return (
        identities.select(BENEFICIARY_ID)
        .distinct()
        .join(
            id_mapping.withColumnRenamed("node", BENEFICIARY_ID), BENEFICIARY_ID, "left"
        )
        .select(
            BENEFICIARY_ID,
            coalesce("root", BENEFICIARY_ID).alias("person_id"),
            coalesce("n_ids", lit(1)).alias("n_ids"),
        )
    )
