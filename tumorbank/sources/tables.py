"""Readers for the landed Parquet deliveries, one table per sheet or fact kind for all providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Clinical and model sheets, in the order the catalogue loads them.
METADATA_SHEETS = ("patient", "patient_sample", "pdx_model", "cell_model", "model_validation", "molecular_sample")
FACT_TABLES = ("mutation", "cna", "expression")

# Column order of each sheet's template (the key columns lead, as in the templates).
TEMPLATE_COLUMNS = {
    "patient": ["patient_id", "sex", "history", "ethnicity", "ethnicity_assessment_method", "initial_diagnosis",
                "age_at_initial_diagnosis"],
    "patient_sample": ["patient_id", "sample_id", "collection_date", "collection_event", "months_since_collection_1",
                       "age_in_years_at_collection", "diagnosis", "tumour_type", "primary_site", "collection_site",
                       "stage", "staging_system", "grade", "grading_system", "virology_status", "sharable",
                       "treatment_naive_at_collection", "treated_at_collection", "treated_prior_to_collection",
                       "model_id"],
    "pdx_model": ["model_id", "host_strain_name", "host_strain_nomenclature", "engraftment_site", "engraftment_type",
                  "sample_type", "sample_state", "passage_number", "publications"],
    "cell_model": ["model_id", "name", "type", "growth_properties", "parent_id", "origin_patient_sample_id",
                   "comments", "supplier", "external_ids", "publications", "model_name", "model_name_aliases",
                   "growth_media", "media_id", "plate_coating", "other_plate_coating", "passage_number",
                   "contaminated", "contamination_details", "supplements", "drug", "drug_concentration"],
    "model_validation": ["model_id", "validation_technique", "description", "passages_tested",
                         "validation_host_strain_nomenclature", "morphological_features", "snp_analysis",
                         "str_analysis", "tumour_status", "model_purity"],
    "molecular_sample": ["model_id", "sample_id", "sample_origin", "passage", "host_strain_name",
                         "host_strain_nomenclature", "engrafted_tumor_collection_site", "raw_data_url",
                         "platform_id"],
}

# Key of each sheet, always scoped by provider.
SHEET_KEYS = {
    "patient": ["patient_id"],
    "patient_sample": ["sample_id"],
    "pdx_model": ["model_id"],
    "cell_model": ["model_id"],
    "model_validation": ["model_id", "validation_technique"],
    "molecular_sample": ["sample_id", "platform_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table; Spark prunes its columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).mutation``.

    Each table is resolved once per accessor (file listing and Parquet footer); a job that scans a table twice
    reuses the same relation, which also lets Spark reuse the scan's exchanges. Rows are never cached.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
