${warehouse_summary}
