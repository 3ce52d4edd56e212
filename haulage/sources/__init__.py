"""Readers and writers for landed topic tables and their record formats."""
