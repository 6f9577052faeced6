"""Column expressions for periods, tariff codes, names, monetary amounts and URLs. All run in the JVM."""
