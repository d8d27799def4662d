"""Column expressions: missing values, dates, vocabularies and loci. None of them shuffles."""
