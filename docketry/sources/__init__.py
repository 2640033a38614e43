"""Readers and writers for input tables, the case sheet, CSV backups, legacy workbook tabs and published tables."""
