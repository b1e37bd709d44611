"""Data marts: three cubes over the fact tables, plus derived pivot tables and rankings."""
