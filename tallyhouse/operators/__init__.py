"""Domain-agnostic DataFrame operators: joins, ranking, loads, history, tests, metrics and builds."""
