"""Query-level jobs built from the operators: the report and its variants, audits and analytics."""
