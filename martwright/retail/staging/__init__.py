"""Staging models that clean the raw tables, and intermediate models shared by several marts."""
