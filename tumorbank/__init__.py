"""tumorbank: Spark jobs that harmonise, audit and export a catalogue of patient-derived cancer models.

Providers deliver clinical sheets (patients, samples, xenograft and in vitro models, validations, the molecular
sample registry) and molecular facts (mutations, copy number, expression). The jobs in this package turn those
deliveries into current, keyed tables, annotate genes and variants, score metadata completeness, and build the
portal's study tables. Everything is a DataFrame transformation, so each job runs over every provider at once.

Layout:

- ``sources``: table and file readers and writers (Parquet deliveries, TSV sheets, VCF, MAF, saved pages).
- ``functions``: column expressions (missing values, dates, vocabularies, loci) with no shuffle of their own.
- ``operators``: reusable DataFrame operators (current rows, gene resolution, id matching, scoring, export).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs for incrementally landed fact files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
