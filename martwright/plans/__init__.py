"""Plans: the warehouse build, its durable daily pipeline, and the query functions."""
