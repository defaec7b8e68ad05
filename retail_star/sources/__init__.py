"""Readers for raw invoice lines and warehouse tables."""
