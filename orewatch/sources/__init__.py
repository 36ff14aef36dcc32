"""Readers for warehouse tables and raw landing feeds."""
