"""DataFrame operators: selection, nesting, structures, tenure, spatial, cascade."""
