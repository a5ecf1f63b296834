"""Marts, reports and dashboard tables built from the Silver layer and the star schema."""
