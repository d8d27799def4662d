"""Each job paired with the DuckDB statement that states what it returns, for tests and reviews."""

from __future__ import annotations

from tumorbank.plans import catalogue, catalogue_sql, genomics, genomics_sql, scoring, scoring_sql
from tumorbank.plans import lineage, literature_sql, study, study_sql
from tumorbank.plans import submissions, treatments
from tumorbank.streaming import fact_append, gene_counts, registry_check

CHECKED = {
    "drug_response_by_gene": (genomics.drug_response_by_gene, genomics_sql.DRUG_RESPONSE_BY_GENE_SQL),
    "release_changes": (catalogue.release_changes, catalogue_sql.RELEASE_CHANGES_SQL),
    "variant_retention": (genomics.variant_retention, genomics_sql.VARIANT_RETENTION_SQL),
    "model_gene_alterations": (genomics.model_gene_alterations, genomics_sql.MODEL_GENE_ALTERATIONS_SQL),
    "gene_locations": (genomics.gene_locations, genomics_sql.GENE_LOCATIONS_SQL),
    "failed_variants": (genomics.failed_variants, genomics_sql.FAILED_VARIANTS_SQL),
    "locate_band_ranges": (genomics.locate_band_ranges, genomics_sql.LOCATE_BAND_RANGES_SQL),
    "locate_protein_changes": (genomics.locate_protein_changes, genomics_sql.LOCATE_PROTEIN_CHANGES_SQL),
    "nearest_collection": (treatments.nearest_collection, study_sql.NEAREST_COLLECTION_SQL),
    "dose_summary": (treatments.dose_summary, study_sql.DOSE_SUMMARY_SQL),
    "metadata_score": (scoring.metadata_score, scoring_sql.METADATA_SCORE_SQL),
    "score_history": (scoring.score_history, scoring_sql.SCORE_HISTORY_SQL),
    "provider_completeness_summary": (scoring.provider_completeness_summary,
                                      scoring_sql.PROVIDER_COMPLETENESS_SUMMARY_SQL),
    "score_summary": (scoring.score_summary, scoring_sql.SCORE_SUMMARY_SQL),
    "rank_models": (scoring.rank_models, scoring_sql.RANK_MODELS_SQL),
    "model_data_types": (scoring.model_data_types, scoring_sql.MODEL_DATA_TYPES_SQL),
    "missing_ethnicity_report": (scoring.missing_ethnicity_report, catalogue_sql.MISSING_ETHNICITY_REPORT_SQL),
    "model_view": (scoring.model_view, catalogue_sql.MODEL_VIEW_SQL),
    "field_completeness": (catalogue.field_completeness, catalogue_sql.FIELD_COMPLETENESS_SQL),
    "value_profile": (catalogue.value_profile, catalogue_sql.VALUE_PROFILE_SQL),
    "denormalised_catalogue": (catalogue.denormalised_catalogue, catalogue_sql.DENORMALISED_CATALOGUE_SQL),
    "reconcile_models": (catalogue.reconcile_models, catalogue_sql.RECONCILE_MODELS_SQL),
    "models_with_all_data": (catalogue.models_with_all_data, catalogue_sql.MODELS_WITH_ALL_DATA_SQL),
    "data_type_overlap": (catalogue.data_type_overlap, catalogue_sql.DATA_TYPE_OVERLAP_SQL),
    "data_type_coverage": (catalogue.data_type_coverage, catalogue_sql.DATA_TYPE_COVERAGE_SQL),
    "provider_data_inventory": (catalogue.provider_data_inventory, catalogue_sql.PROVIDER_DATA_INVENTORY_SQL),
    "release_counts": (catalogue.release_counts, catalogue_sql.RELEASE_COUNTS_SQL),
    "first_release_per_model": (catalogue.first_release_per_model, catalogue_sql.FIRST_RELEASE_PER_MODEL_SQL),
    "model_passages": (catalogue.model_passages, catalogue_sql.MODEL_PASSAGES_SQL),
    "latest_passage_sample": (catalogue.latest_passage_sample, catalogue_sql.LATEST_PASSAGE_SAMPLE_SQL),
    "duplicate_key_rows": (catalogue.duplicate_key_rows, catalogue_sql.DUPLICATE_KEY_ROWS_SQL),
    "new_registry_keys": (catalogue.new_registry_keys, catalogue_sql.NEW_REGISTRY_KEYS_SQL),
    "replace_validation_groups": (catalogue.replace_validation_groups, catalogue_sql.REPLACE_VALIDATION_GROUPS_SQL),
    "publication_index": (catalogue.publication_index, catalogue_sql.PUBLICATION_INDEX_SQL),
    "str_profile_table": (catalogue.str_profile_table, catalogue_sql.STR_PROFILE_TABLE_SQL),
    "resolve_symbols": (genomics.resolve_symbols, genomics_sql.RESOLVE_SYMBOLS_SQL),
    "annotate_locations": (genomics.annotate_locations, genomics_sql.ANNOTATE_LOCATIONS_SQL),
    "lift_by_ensembl": (genomics.lift_by_ensembl, genomics_sql.LIFT_BY_ENSEMBL_SQL),
    "quarantine_unlocated_variants": (genomics.quarantine_unlocated_variants,
                                      genomics_sql.QUARANTINE_UNLOCATED_VARIANTS_SQL),
    "filter_standard_chromosomes": (genomics.filter_standard_chromosomes,
                                    genomics_sql.FILTER_STANDARD_CHROMOSOMES_SQL),
    "normalise_locus": (genomics.normalise_locus, genomics_sql.NORMALISE_LOCUS_SQL),
    "repair_protein_changes": (genomics.repair_protein_changes, genomics_sql.REPAIR_PROTEIN_CHANGES_SQL),
    "cna_ratios": (genomics.cna_ratios, genomics_sql.CNA_RATIOS_SQL),
    "fill_measures": (genomics.fill_measures, genomics_sql.FILL_MEASURES_SQL),
    "gene_mutation_frequency": (genomics.gene_mutation_frequency, genomics_sql.GENE_MUTATION_FREQUENCY_SQL),
    "containment_id_match": (genomics.containment_id_match, genomics_sql.CONTAINMENT_ID_MATCH_SQL),
    "audit_registry": (genomics.audit_registry, genomics_sql.AUDIT_REGISTRY_SQL),
    "overlap_genes": (genomics.overlap_genes, genomics_sql.OVERLAP_GENES_SQL),
    "append_new_mutation_samples": (genomics.append_new_mutation_samples,
                                    genomics_sql.APPEND_NEW_MUTATION_SAMPLES_SQL),
    "fpkm_to_tpm": (genomics.fpkm_to_tpm, genomics_sql.FPKM_TO_TPM_SQL),
    "rescale_tpm": (genomics.rescale_tpm, genomics_sql.RESCALE_TPM_SQL),
    "register_missing_samples": (genomics.register_missing_samples, genomics_sql.REGISTER_MISSING_SAMPLES_SQL),
    "ingest_molecular_facts": (genomics.ingest_molecular_facts, genomics_sql.INGEST_MOLECULAR_FACTS_SQL),
    "clinical_patients": (study.clinical_patients, study_sql.CLINICAL_PATIENTS_SQL),
    "clinical_samples": (study.clinical_samples, study_sql.CLINICAL_SAMPLES_SQL),
    "specimen_timeline": (study.specimen_timeline, study_sql.SPECIMEN_TIMELINE_SQL),
    "treatment_timeline": (study.treatment_timeline, study_sql.TREATMENT_TIMELINE_SQL),
    "case_lists": (study.case_lists, study_sql.CASE_LISTS_SQL),
    "cna_matrix": (study.cna_matrix, study_sql.CNA_MATRIX_SQL),
    "expression_matrix": (study.expression_matrix, study_sql.EXPRESSION_MATRIX_SQL),
    "mutation_maf": (study.mutation_maf, study_sql.MUTATION_MAF_SQL),
    "drug_vocabulary": (treatments.drug_vocabulary, study_sql.DRUG_VOCABULARY_SQL),
    "patient_timeline": (treatments.patient_timeline, study_sql.PATIENT_TIMELINE_SQL),
    "lift_by_entrez": (genomics.lift_by_entrez, genomics_sql.LIFT_BY_ENTREZ_SQL),
}
