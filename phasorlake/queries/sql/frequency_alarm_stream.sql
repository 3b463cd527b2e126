SELECT * FROM alarm_changes
