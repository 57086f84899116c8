"""Sources and sinks: declared-schema table reads, cell grids, landing copies and exports."""
