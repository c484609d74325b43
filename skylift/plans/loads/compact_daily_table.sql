{{current_weather}}
