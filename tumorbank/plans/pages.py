"""Jobs over saved supplier pages: table rows, image manifests, immune markers and harmonised model attributes.

Every job takes ``pages`` as a DataFrame of (provider, model_id, url, html), one saved page per model as the
sharing sheet's database links name them, and works over all pages of all providers in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions.values import is_filled
from tumorbank.operators import pages as ops
from tumorbank.operators.catalogue import current_sheet
from tumorbank.plans.catalogue import latest_passage_sample, model_type_of_models
from tumorbank.sources.tables import Tables

PAGE_KEYS = ("provider", "model_id", "url")

# Tables of model pages: the section title and our names for the data cells of one record, in page order.
PATHOLOGY_TABLE = ("Pathology Data", ("sample_id", "passage", "section", "grade", "tumour_content", "necrosis", "stroma", "inflammation",
                                      "image_low", "image_high"))
INVITRO_TABLE = ("In Vitro Images", ("sample_id", "well", "stain", "notes", "image"))
PAGE_TABLES = (PATHOLOGY_TABLE, INVITRO_TABLE)


def extract_page_tables(pages: DataFrame, tables: Sequence[tuple[str, Sequence[str]]] = PAGE_TABLES) -> DataFrame:
    """Keyed rows of the tables in saved pages: (provider, model_id, url, section, record, fields).

    Each cell gives its link, else its image source, else its text; ``fields`` maps the table's column names to
    the values of one record.
    """
    parts = []
    for title, columns in tables:
        recs = ops.table_records(pages, title, columns, PAGE_KEYS)
        fields = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c) for c in columns]))
        parts.append(recs.select(*PAGE_KEYS, F.lit(title).alias("section"), "record", fields.alias("fields")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def image_manifest(spark: SparkSession, data_dir: str, pages: DataFrame, base_url: str = "") -> DataFrame:
    """One row per image on the models' pages: model, sample, passage, sample type, stain, magnification and address.

    Pathology sections are stained with haematoxylin and eosin (H&E) and shown at low and high magnification; the sample
    called ``ORIGIN`` is the patient's. Culture images are of the model's own type and state their stain.
    """
    keys = ["provider", "model_id", "sample_id", "passage"]
    sections = ops.table_records(pages, *PATHOLOGY_TABLE, PAGE_KEYS)
    sections = ops.image_rows(sections, {"image_low": "low", "image_high": "high"}, keys,
                              F.when(F.col("sample_id") == "ORIGIN", "patient").otherwise("xenograft"), F.lit("H&E"), base_url)
    types = model_type_of_models(spark, data_dir).select("provider", "model_id", F.lower("model_type").alias("model_type"))
    cultures = ops.table_records(pages, *INVITRO_TABLE, PAGE_KEYS).join(types, ["provider", "model_id"], "left").withColumn("passage", F.lit(None).cast("string"))
    return sections.unionByName(ops.image_rows(cultures, {"image": None}, keys, F.col("model_type"), F.col("stain"), base_url))


def extract_immune_markers(spark: SparkSession, data_dir: str, pages: DataFrame) -> DataFrame:
    """Immune marker rows (MSI status, HLA-A, -B and -C alleles) read from each model's page, placed on the
    model's registered sample at the highest passage, with the marker platform id."""
    markers = ops.immune_markers(pages, PAGE_KEYS)
    sample = latest_passage_sample(spark, data_dir).select("provider", "model_id", "sample_id")
    platform = F.when(F.col("marker_name") == "MSI", F.lit("immune_MSI")).otherwise(F.lit("immune_HLA_type"))
    return markers.join(sample, ["provider", "model_id"], "left").select(
        "provider", "model_id", "sample_id", "marker_type", "marker_name", "marker_value",
        platform.alias("platform_id"))


# Model columns that supplier pages describe and the harmonising job fills.
SUPPLIER_COLUMNS = ("model_name", "type", "growth_properties", "growth_media", "media_id", "supplements",
                    "passage_number", "contaminated", "supplier")


def harmonise_supplier_attributes(spark: SparkSession, data_dir: str, pages: DataFrame, hosts: DataFrame,
                                  label_map: DataFrame, columns: Sequence[str] = SUPPLIER_COLUMNS) -> DataFrame:
    """The current cell model sheet patched with attributes read from supplier pages.

    Attributes come from each page by its host's layout (``hosts``: host, layout) and map to model columns by
    ``label_map`` (host, label, column). A page value fills a column only where the sheet's value is missing
    and the page's is not; delivered values stay. Each column appears as delivered (``<column>_delivered``) and patched.
    """
    attrs = ops.extract_attributes(pages, hosts, PAGE_KEYS)
    wide = ops.harmonise_attributes(attrs, label_map, columns, PAGE_KEYS)
    wide = wide.select("provider", "model_id", *[F.col(c).alias(f"_page_{c}") for c in columns])
    cur = current_sheet(Tables(spark, data_dir).cell_model, "cell_model")
    j = cur.join(wide, ["provider", "model_id"], "left")
    patched = [F.when(is_filled(c) | ~is_filled(f"_page_{c}"), F.col(c)).otherwise(F.col(f"_page_{c}")).alias(c)
               for c in columns]
    delivered = [F.col(c).alias(f"{c}_delivered") for c in columns]
    return j.select("provider", "model_id", *patched, *delivered)
