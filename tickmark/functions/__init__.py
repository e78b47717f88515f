"""Column expressions for money, dates and keys. All run entirely in generated JVM code."""
