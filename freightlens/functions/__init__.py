"""Column expressions shared by the analytics modules. All of them run in the JVM."""
