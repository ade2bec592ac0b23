"""Where data comes from and goes to: input tables, delivered files, file versions,
the line contract, and the warehouse sinks."""
