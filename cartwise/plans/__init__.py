"""The analyses, grouped by study, each with DuckDB SQL stating its result."""
