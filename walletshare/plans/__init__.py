"""Layer plans: landing, cleaning, the spend mart, questions, profiling,
validation and publishing, each a composition of DataFrame operators."""
