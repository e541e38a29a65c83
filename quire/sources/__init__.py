"""Inputs and stores: file listings, tables in file order, versioned tables
and the collection store."""
