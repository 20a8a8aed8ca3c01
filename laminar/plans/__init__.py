"""The insurance pipeline (raw, silver and gold layers), its reports and its warehouse."""
