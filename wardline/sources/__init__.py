"""Readers and writers for exports, input tables, the silver table, the warehouse and keyed marts."""
