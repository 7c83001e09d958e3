-- The fact, with whether a wicket goes to the bowler.
SELECT *, (wicket_kind NOT IN ('run out', 'retired hurt', 'obstructing the field', 'retired out')) IS TRUE AS is_strike
FROM {fct_deliveries}
