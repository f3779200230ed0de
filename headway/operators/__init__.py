"""DataFrame operators: entity flattening, observations, joins, aggregates,
rankings and live views. Each takes and returns DataFrames and works on
batch and streaming input alike unless its docstring says otherwise."""
