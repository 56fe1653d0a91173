"""Readers that turn raw tables, text logs and topics into typed DataFrames."""
