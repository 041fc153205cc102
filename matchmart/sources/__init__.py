"""Parse saved responses and user-supplied files into typed rows.

Each document type is read in two steps. `parse_*` returns one row per document, with a
`verdict` and nested content; a second function flattens that into rows. Jobs reuse the
parsed result, so one parse feeds both their output tables and their list of invalid documents.
Workbooks can be too large for a single row, so each sheet row carries the file's verdict instead.
"""
