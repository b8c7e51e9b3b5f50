"""Readers with fixed schemas for the tables, raw click logs, message-bus records and text."""
