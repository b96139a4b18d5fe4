"""Declared schemas, the Cadastre handle, loading and file helpers."""
