"""Column expressions shared by the models, checks and reports. All run natively in the JVM."""
