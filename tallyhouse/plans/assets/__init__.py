"""Fund client reporting: holdings valued in euros, cash flows, performance and client history."""
