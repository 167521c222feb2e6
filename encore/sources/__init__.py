"""Sources and sinks: raw table folders, landed (bronze) batches with a
manifest, silver and gold writers, versioned warehouse tables, JDBC."""
