"""Reports and audits over the warehouse tables, implemented as DataFrame transformations."""
