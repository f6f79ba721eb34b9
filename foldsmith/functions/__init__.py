"""Column expressions that run entirely in the JVM and treat null as the only missing value."""
