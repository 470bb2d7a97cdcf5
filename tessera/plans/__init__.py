"""Plans: the warehouse, audit, history, catalogue and replacement jobs built from
sources, functions and operators."""
