"""DataFrame-in, DataFrame-out operators: parsing, features, rules, forest, evaluation, reports."""
