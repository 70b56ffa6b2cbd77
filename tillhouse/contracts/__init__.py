"""Data contracts: declarative validation rules for rows and files."""
