"""Column expressions shared by the operators. All run inside the JVM except the HTML
heading helper, which is an Arrow-batched pandas UDF around the standard-library parser."""
