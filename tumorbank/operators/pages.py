"""Extraction from saved web pages: table cells, fixed-width records, labelled attributes, immune markers and
image manifests.

Pages are rows of a DataFrame (one whole HTML text per row), so extraction is a projection with Spark's regular
expression functions, run inside whole-stage code generation over all pages at once; nothing is fetched or
parsed one page at a time. The patterns read the markup suppliers' pages use (sections titled by a
``div.rc-title``, data cells ``td.data``, definition lists, two-column tables and labelled blocks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumorbank.operators.dims import bounded_broadcast


def unescape(c: Column) -> Column:
    """Text with the common HTML entities replaced."""
    out = c
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                         ("&amp;", "&")):
        out = F.regexp_replace(out, entity, char)
    return out


def text_of(c: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities replaced, white space collapsed and trimmed."""
    return F.trim(F.regexp_replace(unescape(F.regexp_replace(c, r"<[^>]+>", " ")), r"\s+", " "))


def section_table(html: Column, title: str) -> Column:
    """The first ``<table>`` after the section titled ``title`` (a ``div.rc-title``), or empty."""
    pattern = r'(?s)class="rc-title"[^>]*>\s*' + title + r"\s*</div>.*?(<table.*?</table>)"
    return F.regexp_extract(html, pattern, 1)


def cell_value(cell: Column) -> Column:
    """A cell's link target, else its image source, else its text."""
    href = F.regexp_extract(cell, r'href="([^"]*)"', 1)
    src = F.regexp_extract(cell, r'src="([^"]*)"', 1)
    return F.when(href != "", unescape(href)).when(src != "", unescape(src)).otherwise(text_of(cell))


def data_cells(table: Column) -> Column:
    """Values of the ``td.data`` cells of a table, in document order."""
    cells = F.regexp_extract_all(table, F.lit(r'(?s)<td[^>]*class="data[^"]*"[^>]*>(.*?)</td>'), 1)
    return F.transform(cells, cell_value)


def table_records(pages: DataFrame, title: str, columns: Sequence[str], keys: Sequence[str] = ("url",)) -> DataFrame:
    """Records of the table after section ``title``: its data cells in order, ``len(columns)`` to a record.

    One row per record with ``record`` (from 0) and the named columns. Cells missing from the last record are null.
    """
    width = len(columns)
    cells = data_cells(section_table(F.col("html"), title))
    rows = pages.select(*keys, cells.alias("_cells")).where(F.size("_cells") > 0)
    starts = F.sequence(F.lit(1), F.size("_cells"), F.lit(width))
    rows = rows.select(*keys, F.posexplode(F.transform(starts, lambda at: F.slice("_cells", at, width))).alias("record", "_cells"))
    return rows.select(*keys, "record", *[F.get("_cells", F.lit(i)).alias(c) for i, c in enumerate(columns)])


# Page layouts that hold labelled attributes, each as a pattern with a label group and a value group.
ATTRIBUTE_LAYOUTS = {
    "definition_list": r"(?s)<dt[^>]*>(.*?)</dt>\s*<dd[^>]*>(.*?)</dd>",
    "two_column_table": r"(?s)<tr[^>]*>\s*<th[^>]*>(.*?)</th>\s*<td[^>]*>(.*?)</td>\s*</tr>",
    "labelled_block": r'(?s)<span class="label">(.*?)</span>\s*<span class="value">(.*?)</span>',
}


def extract_attributes(pages: DataFrame, hosts: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """(keys, host, label, value): labelled attributes of each page, read with the layout its host uses.

    ``hosts`` maps (host, layout) with layouts named in :data:`ATTRIBUTE_LAYOUTS`; pages of other hosts yield
    nothing. Labels lose a trailing colon and are compared lower-cased downstream.
    """
    host = F.regexp_extract(F.col("url"), r"^[a-z]+://([^/:]+)", 1)
    p = pages.select(*keys, "html", host.alias("host")).join(bounded_broadcast(hosts, 100_000), "host")
    parts = []
    for layout, pattern in ATTRIBUTE_LAYOUTS.items():
        sel = p.where(F.col("layout") == layout)
        labels = F.regexp_extract_all(F.col("html"), F.lit(pattern), 1)
        values = F.regexp_extract_all(F.col("html"), F.lit(pattern), 2)
        z = sel.select(*keys, "host", F.posexplode(F.arrays_zip(labels.alias("l"), values.alias("v"))).alias(
            "position", "_z"))
        parts.append(z.select(*keys, "host", "position",
                              F.regexp_replace(text_of(F.col("_z.l")), r":$", "").alias("label"),
                              text_of(F.col("_z.v")).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_key(c: Column) -> Column:
    """A label as compared: trimmed, lower-cased, without a trailing colon."""
    return F.lower(F.trim(F.regexp_replace(F.trim(c), r":$", "")))


def harmonise_attributes(attributes: DataFrame, label_map: DataFrame, columns: Sequence[str],
                         keys: Sequence[str] = ("url",)) -> DataFrame:
    """One row per page with the common ``columns``: each attribute mapped through ``label_map`` (host, label,
    column), labels compared by :func:`label_key`; the first labelled value per column wins."""
    m = label_map.select("host", label_key(F.col("label")).alias("_label"), "column")
    a = attributes.withColumn("_label", label_key(F.col("label"))).join(bounded_broadcast(m, 100_000),
                                                                        ["host", "_label"])
    a = a.where(F.col("value") != "")
    return a.groupBy(*keys).pivot("column", list(columns)).agg(F.min_by("value", "position"))


# HLA genes whose alleles are reported, each as its own marker row.
HLA_GENES = ("A", "B", "C")


def immune_markers(pages: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Immune marker rows from page text: MSI status and HLA alleles grouped by gene.

    ``MSI Status`` followed by ``MSI-H``, ``MSI-L`` or ``MSS`` gives one ``MSI`` row (value without ``MSI-``);
    alleles written ``A*02:01`` after ``HLA`` give one row per gene with its alleles as ``HLA-A*02:01, ...``
    in page order, duplicates removed.
    """
    text = text_of(F.col("html"))
    msi = F.regexp_extract(text, r"MSI Status:?\s*(MSI-[A-Za-z]+|MSS)\b", 1)
    alleles = F.regexp_extract_all(F.regexp_extract(text, r"(?s)(HLA.*)", 1), F.lit(r"\b([ABC]\*\d{2}:\d{2})"), 1)
    p = pages.select(*keys, msi.alias("_msi"), F.array_distinct(alleles).alias("_hla"))
    msi_rows = p.where(F.col("_msi") != "").select(
        *keys, F.lit("Model Genomics").alias("marker_type"), F.lit("MSI").alias("marker_name"),
        F.regexp_replace("_msi", r"^MSI-", "").alias("marker_value"))
    genes = F.array(*[F.lit(g) for g in HLA_GENES])
    per_gene = p.where(F.size("_hla") > 0).select(*keys, "_hla", F.explode(genes).alias("_g"))
    hla = per_gene.select(*keys, F.lit("HLA type").alias("marker_type"),
                          F.concat(F.lit("HLA-"), F.col("_g")).alias("marker_name"),
                          F.array_join(F.transform(F.filter("_hla", lambda a: a.startswith(F.col("_g"))),
                                                   lambda a: F.concat(F.lit("HLA-"), a)), ", ").alias(
                              "marker_value")).where(F.col("marker_value") != "")
    return msi_rows.unionByName(hla)


def image_rows(records: DataFrame, images: dict[str, str | None], keys: Sequence[str], sample_type: Column, stain: Column,
               base_url: str = "") -> DataFrame:
    """One row per image of ``records``: the keys, ``sample_type``, ``stain``, ``magnification`` and ``url``.

    ``images`` names the columns that hold images, each with its magnification. Addresses without a scheme are taken
    from ``base_url`` on; missing images give no row.
    """
    each = F.explode(F.array(*[F.struct(F.lit(power).cast("string").alias("magnification"), F.trim(column).alias("at")) for column, power in images.items()]))
    found = records.select(*keys, sample_type.alias("sample_type"), stain.alias("stain"), each.alias("_image")).where(F.col("_image.at") != "")
    at = F.col("_image.at")
    return found.select(*keys, "sample_type", "stain", "_image.magnification", F.when(at.contains("://"), at).otherwise(F.concat(F.lit(base_url), at)).alias("url"))


def filed_images(images: DataFrame, folder: str = "images") -> DataFrame:
    """Where to file the xenograft images of ``images`` (``model_id``, ``url``, ``sample_type``, ``caption``).

    Adds the ``passage`` that the caption names, such as ``P10``, and ``path``: the image's own name in its model's
    folder.
    """
    name = F.regexp_extract("url", r"([^/?#]+)(?:[?#].*)?$", 1)
    passage = F.nullif(F.regexp_extract("caption", r"\b(P\d+)", 1), F.lit(""))
    return images.where(F.lower("sample_type") == "xenograft").select("*", passage.alias("passage"), F.concat_ws("/", F.lit(folder), "model_id", name).alias("path"))


def pair_labels(lines: DataFrame, labels: Sequence[str], skip: Sequence[str] = (), keys: Sequence[str] = ("doc_id",),
                overrides: DataFrame | None = None) -> DataFrame:
    """Data-sheet text as (keys, label, value): the n-th label line of a document paired with its n-th value
    line, boilerplate lines (containing any ``skip`` phrase) left out, PubMed ids collected as ``pubmed`` rows.

    ``lines`` holds (keys, line_no, line); a label line equals one of ``labels`` (case and a trailing colon
    ignored). ``overrides`` (keys, label, value) replace the extracted value of the same label.
    """
    text = F.trim(F.col("line"))
    boiler = F.lit(False)
    for phrase in skip:
        boiler = boiler | F.lower(text).contains(phrase.lower())
    norm = F.lower(F.regexp_replace(text, r":\s*$", ""))
    wanted = [x.lower() for x in labels]
    tagged = lines.where((text != "") & ~boiler).select(
        *keys, "line_no", text.alias("text"), norm.isin(*wanted).alias("_is_label"))
    w = Window.partitionBy(*keys, "_is_label").orderBy("line_no")
    numbered = tagged.withColumn("_n", F.row_number().over(w))
    lab = numbered.where("_is_label").select(*keys, "_n", F.regexp_replace("text", r":\s*$", "").alias("label"))
    val = numbered.where(~F.col("_is_label")).select(*keys, "_n", F.col("text").alias("value"))
    pairs = lab.join(val, [*keys, "_n"], "left").drop("_n")
    pmids = lines.select(*keys, F.explode(F.regexp_extract_all(F.col("line"), F.lit(r"(?i)PMID:?\s*(\d{5,9})"), 1))
                         .alias("value")).distinct().select(*keys, F.lit("pubmed").alias("label"), "value")
    out = pairs.unionByName(pmids)
    if overrides is not None:
        o = overrides.select(*keys, "label", F.col("value").alias("_o"))
        out = out.join(o, [*keys, "label"], "full").select(*keys, "label", F.coalesce("_o", "value").alias("value"))
    return out
